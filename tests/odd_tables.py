"""Writers for edge-case test datasets. All data is synthetic and deliberately corrupted."""

import json
import math
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

from creditloom.sources import schemas
from tests.support import write_rows

NAN, INF = math.nan, math.inf
SCALABLE_TABLES = (
    schemas.TRANSACTIONS,
    schemas.UPLOAD_LINES,
    schemas.RISK_LABELS,
    schemas.PAST_SCORES,
    schemas.SCORE_REQUESTS,
    schemas.BATCH_REQUESTS,
    schemas.PROFILE_REQUESTS,
)
# IDs that are distinct only under exact comparison, or that the wrong CSV dialect would alter.
EDGE_CASE_IDS = ["", " ", "a", "A", "a ", "café", "café", "～", "\U0001f600", "null"]
EDGE_CASE_IDS += ['say "hi", twice', "two\nlines", "back\\slash", "#hash"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024-02-29",
    "2023-02-29",
    "2024-03-10 02:30:00",
    "2024-06-30T23:30:00-04:30",
    "2024-07-01T00:30:00+14:00",
    "2024-07-01T00:30:00+14:01",
    "2024-07-01T24:00:00",
    "2024-07-01T10:00:60Z",
    "2024-07-01T10:00:00.5Z",
    "2024-07-01t10:00:00z",
    "2024-07-01Z",
    "2024-07-01\n",
    " 2024-07-01",
    "2024-7-1",
    "002024-03-01",
    "0000-00-00 00:00:00",
    "1677-12-31",
    "2262-01-01",
    "２０２４-07-01",
]
BASE_RECORD = {
    "CustomerId": "c1",
    "total_amount": 1500.75,
    "transaction_count": 12,
    "days_since_last_transaction": 7,
    "days_since_first_transaction": 365,
}


def body(extra: str = "", **overrides) -> str:
    """Serialize ``BASE_RECORD`` with ``overrides``, appending ``extra`` as raw JSON members."""
    return (
        json.dumps(BASE_RECORD | overrides)[:-1] + (f", {extra}" if extra else "") + "}"
    )


EDGE_CASE_RECORDS = [
    body(),
    body(transaction_count=-5, days_since_last_transaction=-7),
    body(total_amount=1e15, transaction_count=10**6),
    body(total_amount=1e300, transaction_count=10**30),
    body(total_amount=" 2.5e3 ", transaction_count="12.0", active_recently=False),
    body(avg_amount=0, monetary_per_day=None, std_amount="unknown"),
    body(CustomerId=""),
    body(CustomerId='{"é\\\n'),
    body(CustomerId=17),
    body(CustomerId=None, total_amount=None),
    body(CustomerId=["c1"], total_amount={"value": 1}),
    body(transaction_count=1.5, amount_category_code="high", avg_amount=""),
    body(
        total_amount="NaN", avg_amount="true", log_total_amount="7d", avg_txn_size=".5"
    ),
    body('"total_amount": 90'),
    body('"total_amount": null'),
    body('"TOTAL_AMOUNT": "x", "customerid": 1, "_unreadable": "no"'),
    body('"device": {"total_amount": "hidden", "a": 1, "a": 2}'),
    body('"avg_amount": {"a": 1, "a": 2}'),
    body('"avg_amount": 1e999'),
    body('"CustomerId": 1e999'),
    json.dumps({key.lower(): value for key, value in BASE_RECORD.items()}),
    json.dumps(body()),
    json.dumps([BASE_RECORD]),
    "{}",
    "null",
    "17",
    '"see attachment"',
]
MALFORMED_BODIES = [
    None,
    "",
    body()[:-9],
    body() + " x",
    body() + body(),
    body() + "]",
    body() + ",0]",
    body().replace('"', "'"),
    body()[:-1] + ",}",
    body('"other": NaN'),
    body('"other": 01'),
    body('"other": "raw\ttab"'),
]
UPLOADS = {
    1: [
        "transaction_id,customer_id,amount,start_time,fraud_result,memo,country_code",
        "9007199254740993,a,1.5,2024-01-01,1,plain,256",
        '9007199254740993.0," a "," -2e2 ",,0,"say ""hi"", twice",2.0',
        '1e3,"","1,500",NA,1.0,back\\,2147483648',
        '9223372036854775808,null,7d,x,2,"""",2.5',
        "-0,b,1e999,x,,,25e-1",
        "1,b,.5,x,0,,250e-1",
        "",
        "1,too,few",
        "1,too,many,,,,,",
        '1,a,1,x,0,"unclosed,1',
        '1,a,1,x,0,in"side,1',
        '1,a,1,x,0,"closed"early,1',
        '1,a,1,x,0,"' + 'long ""memo"", ' * 5000 + '",1',
    ],
    2: [
        'start_time,"amount",amount,customer_id,,is_high_risk',
        "x,-1,2,c,,1",
        "x,,2,c,,no",
    ],
    3: ["Customer_ID,amount ,start_time", "a,1,x"],
    4: ["customer_id,amount,start_time"],
    5: ["", "a,1,x"],
    6: ['customer_id,amount,"start_time', "a,1,x"],
    7: [None, "a,1,x"],
    8: ["amount", "-1", "word", '""', " "],
}


def copy_models(source_dir, folder):
    """Copy the saved model tables from ``source_dir`` to ``folder``."""
    for table in (schemas.SAVED_MODELS, schemas.SAVED_TREES):
        filename = f"{table.name}.parquet"
        shutil.copyfile(Path(source_dir, filename), Path(folder, filename))


def write_empty_tables(folder):
    """Write each scalable table with no rows."""
    for table in SCALABLE_TABLES:
        write_rows(folder, table, [])


def write_blank_tables(folder):
    """Write each scalable table with nulls in all nullable columns, except for one customer ID."""
    timestamp = datetime(2024, 5, 1)
    transactions = [
        {"transaction_id": 1, "loaded_at": timestamp},
        {"transaction_id": 1, "loaded_at": datetime(2024, 11, 1), "customer_id": "a"},
    ]
    rows_per_table = (
        transactions,
        [{"file_id": 1, "line_no": 2, "line_text": ""}],
        [{"customer_id": "a", "is_high_risk": 1}],
        [{"score_id": 1, "model_name": "m", "scored_at": timestamp}],
        [{"request_id": 1, "received_at": timestamp}],
        [{"batch_id": 1, "received_at": timestamp}],
        [{"request_id": 1, "received_at": timestamp}],
    )
    for table, rows in zip(SCALABLE_TABLES, rows_per_table):
        write_rows(folder, table, rows)


def write_uniform_tables(folder):
    """Write identical transactions and labels for all customers, giving zero-variance features."""
    customer_ids = [f"c{i}" for i in range(12)]
    base_row = {
        "transaction_id": 1,
        "amount": 0.1,
        "txn_value": 0.1,
        "start_time": "2024-01-01",
    }
    base_row |= {"channel_id": "web", "country_code": 256, "fraud_result": 0}
    transactions = [
        base_row | {"customer_id": customer_id, "loaded_at": datetime(2024, month, 1)}
        for customer_id in customer_ids
        for month in (1, 1, 12)
    ]
    write_empty_tables(folder)
    write_rows(folder, schemas.TRANSACTIONS, transactions)
    write_rows(
        folder,
        schemas.RISK_LABELS,
        [{"customer_id": c, "is_high_risk": 0} for c in customer_ids],
    )


def write_odd_tables(folder):
    """Write each scalable table with a mix of typical and edge-case rows."""
    rng = random.Random(7)
    customer_ids = EDGE_CASE_IDS + [f"c{i}" for i in range(40)]

    def random_timestamp():
        return datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(366 * 86400))

    def sample_value(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    transactions = [
        {
            "transaction_id": i // 2,
            "customer_id": "hot" if i % 3 == 0 else rng.choice([None, *customer_ids]),
            "currency_code": "UGX",
            "country_code": sample_value(256, None),
            "provider_id": f"p{rng.randrange(300)}",
            "product_category": sample_value(
                "airtime", None, "", "MISSING", "Airtime", "7"
            ),
            "channel_id": sample_value(
                rng.choice(["web", "app"]), None, "web ", "\U0001f600", "～"
            ),
            "amount": sample_value(
                rng.randrange(-400, 4000) / 4, None, NAN, INF, -INF, -0.0, 2.5e6
            ),
            "txn_value": sample_value(rng.lognormvariate(5, 2), None, NAN, 0.0),
            "start_time": sample_value(
                random_timestamp().isoformat() + "Z", *EDGE_CASE_TIMESTAMPS
            ),
            "pricing_strategy": sample_value(2, None, 0, 4),
            "fraud_result": sample_value(0, 1, 1, 1, None, 2),
            "loaded_at": sample_value(
                datetime(2024, 9, 30, 23, 59), datetime(2024, 10, 1), random_timestamp()
            ),
        }
        for i in range(600)
    ]
    transactions += [
        transactions[1] | {"start_time": text} for text in EDGE_CASE_TIMESTAMPS
    ]
    transactions += [
        transactions[2] | {"customer_id": "timeless", "start_time": "unknown"},
        transactions[2]
        | {"customer_id": "moneyless", "start_time": "2024-04-01", "amount": None},
        transactions[2] | {"customer_id": "early", "start_time": "1969-12-31T23:59:59"},
        transactions[2] | {"customer_id": None, "start_time": "2025-03-01T01:00:00"},
        transactions[2] | {"channel_id": "new", "loaded_at": datetime(2025, 1, 1)},
        *transactions[:20],
    ]
    upload_lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in UPLOADS.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]
    labels = [
        {"customer_id": customer_id, "is_high_risk": int(i % 3 == 0)}
        for i, customer_id in enumerate(
            [*customer_ids[:-5], "hot", "timeless", "stranger"]
        )
    ]
    scores = [
        {
            "score_id": i,
            "model_name": model_name,
            "customer_id": (
                "a"
                if model_name == "pilot"
                else sample_value(rng.choice(customer_ids), None, "hot")
            ),
            "scored_at": sample_value(random_timestamp(), datetime(2024, 6, 1)),
            "score": sample_value(
                round(rng.random(), digits), None, NAN, INF, 0.5, -0.0, 0.0
            ),
        }
        for i, (model_name, digits) in enumerate(
            [("fine", 9), ("", 1), ("rules", 0), ("pilot", 2)] * 80
        )
    ]
    score_requests = [
        {"request_id": i, "received_at": random_timestamp(), "body": text}
        for i, text in enumerate(
            [*EDGE_CASE_RECORDS, *MALFORMED_BODIES, f" \n{body()}\t"]
        )
    ]
    batch_bodies = [
        '{"sender": 1, "customers": [' + ", ".join(EDGE_CASE_RECORDS) + "]}",
        '{"customers": [' + body() + "]}",
        '{"customers": [' + body() + "]} x",
        '{"Customers": [' + body() + "]}",
        '{"customers": ' + body() + "}",
        '{"customers": []}',
        '{"customers": "none"}',
        '{"customers": ""}',
        '{"customers": null}',
        body(),
        *MALFORMED_BODIES[:3],
    ]
    batch_requests = [
        {"batch_id": i, "received_at": random_timestamp(), "body": text}
        for i, text in enumerate(batch_bodies)
    ]
    profile_requests = [
        {
            "request_id": i,
            "received_at": sample_value(random_timestamp(), datetime(2024, 12, 31)),
            "customer_id": rng.choice([None, "DASHBOARD_USER", *EDGE_CASE_IDS]),
            "recency": sample_value(rng.uniform(0, 365), 0.0, 365.0, 365.5, -1.0, None),
            "frequency": sample_value(rng.uniform(0, 20), 0.0, 100.0, 101.0, NAN),
            "monetary_volatility": sample_value(rng.random(), 0.0, 1.0, 1.5),
            "avg_amount": sample_value(
                rng.lognormvariate(9, 2), 0.0, 5000.25, 1e12, INF, -INF
            ),
            "weekend_ratio": sample_value(rng.random(), -0.0, 1.0, None),
        }
        for i in range(150)
    ]
    rows_per_table = (
        transactions,
        upload_lines,
        labels,
        scores + scores[:9],
        score_requests,
        batch_requests,
        profile_requests,
    )
    for table, rows in zip(SCALABLE_TABLES, rows_per_table):
        write_rows(folder, table, rows)
