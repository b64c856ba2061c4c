-- The list of branches and states, with empty text as null.
SELECT nullif(sol_id, '') AS sol_id, nullif(state, '') AS state FROM pwt_wht_states
