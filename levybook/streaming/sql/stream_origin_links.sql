-- The links once both streams are used up.
-- uses: origin_links
SELECT * FROM origin_links
