"""Generator for random, deliberately corrupted source tables. All data is synthetic.

Accounts, IDs, amounts and timestamps have low cardinality, so ties and key collisions are common.
"""

import random
from collections import Counter
from datetime import date, timedelta

from levybook.sources.schemas import REQUIRED_TEXT_COLUMNS, LEG_KEY
from tests.support.books import (
    CLEARING_ACCOUNT,
    CORRESPONDENT_ACCOUNT,
    DAY,
    DAY_BEFORE,
    LEVY_ACCOUNT,
    TILL_ACCOUNT,
    BankDataBuilder,
    make_acid,
    make_timestamp,
)

CUSTOMERS = [f"{number:010}" for number in range(1, 25)]
DAYS = [date(2023, 10, 31), date(2023, 11, 5), DAY_BEFORE, DAY, DAY, date(2023, 11, 20)]
TIMES_OF_DAY = [
    "00:00",
    "00:04",
    "01:30",
    "09:15:30.5",
    "12:00",
    "12:10",
    "23:55",
    "23:59:59",
]
AMOUNTS = [
    "-5",
    "0",
    "50",
    "4000",
    "9999.99",
    "10000",
    "10000",
    "25000.75",
    "1000000",
    "3000000",
]
NARRATIVES = [
    "WEB shop",
    "pos kiosk",
    " POS",
    "NIP/other bank",
    'say "hi",\nbye',
    "Ẹ káàbọ̀",
]
BVNS = [
    "NULL",
    "null",
    " NULL",
    "N/A",
    "00000000000",
    "123",
    "١٢٣٤٥٦٧٨٩٠١",
    "22000000001\n",
]
STATES = [
    "Eastmark",
    "Eastmark ",
    "eastmark",
    "NA",
    'Hill, "Upper"',
    "Ọ̀dàn",
    "Two\nLines",
    None,
]
SETTLEMENT_NARRATIVES = [
    "STAMP DUTY POS:18-11-2023",
    "STAMP DUTY POS:7-11-2023 batch 12",
    "STAMP DUTY POS:31-11-2023",
    "STAMP DUTY POS:18/11/2023",
    "STAMP DUTY POS:01-01-0000",
    "STAMP DUTY WEB: 18/-09-019",
    "STAMP DUTY WEB: 18-9-2023",
    "STAMP DUTY WEB",
    "stamp duty web: 18-11-2023",
]
NON_NULL_COLUMNS = {"htd": {*LEG_KEY, "rcre_time", "tran_amt"}}


def generate_dirty_data(seed=1):
    rng = random.Random(seed)
    builder = BankDataBuilder.opened()
    _add_accounts(builder, rng)
    id_counts_by_date = Counter()

    def next_tran_id(timestamp):
        id_counts_by_date[timestamp.date()] += 1
        return f"S{id_counts_by_date[timestamp.date()]}"

    for _ in range(260):
        _add_payment(builder, rng, next_tran_id)
    for _ in range(25):
        _add_small_transfers(builder, rng, next_tran_id)
    for narrative in SETTLEMENT_NARRATIVES * 3:
        timestamp = make_timestamp(
            day=rng.choice([date(2019, 9, 17), date(2019, 9, 18), DAY_BEFORE, DAY])
        )
        builder.settlement(
            next_tran_id(timestamp), narrative, rng.choice(["50", "125.01"]), timestamp
        )
    for number in CUSTOMERS[:6]:
        builder.payment(next_tran_id(make_timestamp()), LEVY_ACCOUNT, number, 50)
        builder.leg("LUMP", int(number), "D", number, 50)
    builder.leg("LUMP", 7, "C", LEVY_ACCOUNT, 300)
    builder.payment("REMITTANCE", LEVY_ACCOUNT, TILL_ACCOUNT, 3000)
    _corrupt_rows(builder, rng)
    return builder


def _add_accounts(builder, rng):
    customer_ids = [f"R{number}" for number in range(16)]
    for number in CUSTOMERS:
        builder.account(
            number,
            customer_id=rng.choice(customer_ids),
            account_type=rng.choice(["SBA", "SBA", "CAA", "CAA", "ODA", "TDA"]),
            currency=rng.choice(["NGN", "NGN", "USD"]),
            vision_ouc=rng.choice(["NG01BR00", *(f"NG01BR000{n}RT" for n in range(7))]),
        )
    builder.account("NGN2508080", customer_id="D000", account_type="OAB")
    builder.warehouse_account("0000000099", internal_acid=make_acid(CUSTOMERS[0]))
    builder.warehouse_account(CUSTOMERS[1], le_book="02")
    builder.warehouse_account(CUSTOMERS[2], country="XA", internal_acid="abroad")
    builder.add("gam", acid="abroad", foracid=CUSTOMERS[2], cif_id="X1")
    builder.add("gam", acid="core only", foracid="NGN25080801")
    for customer_id in rng.choices([*customer_ids, "D000"], k=36):
        bvn = rng.choice([*BVNS, *(f"220000000{number:02}" for number in range(14))])
        builder.add("rpt_customer_bvn", customer_id=customer_id, bvn=bvn)
    for customer_id in rng.choices(customer_ids, k=26):
        bank_id = rng.choice(["NG", "NG", "NG", "XA"])
        corp_id = rng.choice([None, "FIRM"])
        builder.add(
            "crm_accounts", orgkey=customer_id, bank_id=bank_id, corp_id=corp_id
        )
    for state in STATES:
        builder.add("pwt_wht_states", sol_id=f"000{rng.randrange(6)}", state=state)


def _add_payment(builder, rng, next_tran_id):
    """Add a payment with random payers and payees, and zero, one or two levy charges."""
    timestamp = make_timestamp(rng.choice(TIMES_OF_DAY), rng.choice(DAYS))
    tran_id = next_tran_id(timestamp)
    amount = rng.choice(AMOUNTS)
    non_customer_accounts = [
        CLEARING_ACCOUNT,
        CLEARING_ACCOUNT,
        CLEARING_ACCOUNT,
        TILL_ACCOUNT,
        TILL_ACCOUNT,
        CORRESPONDENT_ACCOUNT,
        "unknown",
    ]
    payers = rng.choices(
        [*CUSTOMERS, *non_customer_accounts], k=rng.choice([0, 1, 1, 1, 1, 1, 1, 3])
    )
    payees = rng.choices(CUSTOMERS, k=rng.choice([1, 1, 1, 4]))
    for leg_no, payee in enumerate(payees, 1):
        builder.leg(
            tran_id,
            leg_no,
            "C",
            payee,
            amount,
            timestamp,
            tran_particular=rng.choice(NARRATIVES),
            pstd_user_id=rng.choice(["CDCI", "TELLER"]),
            tran_type=rng.choice("CTTTL"),
        )
    for leg_no, payer in enumerate(payers, len(payees) + 1):
        builder.leg(
            tran_id, leg_no, "D", payer, rng.choice([amount, amount, "4000"]), timestamp
        )
    for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
        charged_at = timestamp + timedelta(
            minutes=rng.choice([0, 0, 10, 24 * 60, 7 * 24 * 60])
        )
        posted_at = charged_at + timedelta(days=rng.choice([0, 0, 0, 0, 1]))
        charge_id = next_tran_id(charged_at)
        for leg_no, payee in enumerate(payees, 1):
            builder.leg(
                charge_id, 2 * leg_no, "D", payee, 50, charged_at, pstd_date=posted_at
            )
            levy_account = rng.choice([LEVY_ACCOUNT, LEVY_ACCOUNT, "NGN2508080"])
            builder.leg(
                charge_id,
                2 * leg_no + 1,
                "C",
                levy_account,
                50,
                charged_at,
                rcre_time=posted_at,
            )
            logged_at = rng.choice([posted_at, posted_at, posted_at, charged_at])
            builder.attempt(
                tran_id,
                payee,
                charge_id,
                timestamp,
                logged_at,
                part_tran_srl_num=leg_no,
            )


def _add_small_transfers(builder, rng, next_tran_id):
    payer, payee = rng.sample(CUSTOMERS[:5], 2)
    timestamp = make_timestamp(rng.choice(TIMES_OF_DAY), rng.choice(DAYS))
    for _ in range(rng.randrange(2, 7)):
        builder.payment(
            next_tran_id(timestamp),
            payer,
            payee,
            rng.choice(["2000", "4000"]),
            timestamp,
        )
        timestamp += timedelta(seconds=rng.choice([0, 60, 300, 600, 600, 601, 86_400]))


def _corrupt_rows(builder, rng):
    """Corrupt individual values, then duplicate rows. Rows sharing a leg key stay identical."""
    ledger = builder.tables["htd"]
    levy_log = builder.tables["stamp_duty"]
    for leg in rng.sample(ledger, 60):
        ledger.append(leg | {"bank_id": "XA", "part_tran_type": rng.choice("CDX")})
    for leg in rng.sample(ledger, 40):
        leg.update(rng.choice([{"pstd_flg": "N"}, {"del_flg": "Y"}]))
    for attempt in rng.sample(levy_log, 60):
        attempt.update(rng.choice([{"coll_flg": "N"}, {"part_tran_srl_num": 2}]))
    for source, rows in builder.tables.items():
        protected_columns = {
            *REQUIRED_TEXT_COLUMNS.get(source, ()),
            *NON_NULL_COLUMNS.get(source, ()),
        }
        for row in rows:
            for column, value in row.items():
                if column not in protected_columns and rng.random() < 0.025:
                    string_variants = (
                        ["", value.lower(), f"{value} "]
                        if isinstance(value, str)
                        else []
                    )
                    row[column] = rng.choice([None, *string_variants])
        if source not in ("gam", "accounts_dly"):
            rows.extend(rng.choices(rows, k=len(rows) // 8))
        rng.shuffle(rows)
