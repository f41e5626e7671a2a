"""Builders for small test warehouses. All identifiers, names and remarks are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimcloak.sources.warehouse import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(11,0)": pa.decimal128(11, 0),
    "decimal(12,2)": pa.decimal128(12, 2),
}

WELL_FORMED_TINS = [f"{number:09d}" for number in (*range(1, 25), 123456789, 999999999)]
MALFORMED_TINS = [
    "",
    "   ",
    "1",
    "0",
    "00-0000002",
    "000000003\n",
    " 000000004",
    "１２３４５６７８９",
    "0000000001",
    "00000000X",
    "0000000\U0001f6001",
    "UNKNOWN",
    "unknown",
    "\U0001f600",
    "x" * 720,
]
REMARKS = [
    None,
    "",
    "see 000000001 and 000000001, or 00-0000002",
    "0000000011 is too long; 00000001 too short; 100-0000003 and 00-00000034 run on",
    "tab\t000000005\nline feed, é000000006é, 7-000000007, ７000000008",
    "000000000 and 555555555 name no one",
    "filler " * 5000 + "12-3456789",
]
COLUMN_NAMES = [
    "tax_num",
    "TAX_NUM",
    "tax_num2",
    "owng_prvdr_tİn_num",
    "bene_id",
    "clm_id",
]
LANDING_FILES = {
    "plain": [
        "tax_num|bene_id|clm_id",
        "000000001|1|2",
        "000000001|1|2",
        "||",
        " 1 |007|",
        "",
    ],
    "mixed": [
        "CLM_ID|note|Bene_Id|OWNG_PRVDR_TIN_NUM|",
        "5|a|6|000000002|",
        "5|a|6|000000002",
    ],
    "bad ids": ["tax_num|bene_id|clm_id", "1|N/A|2", "1|1|1.2E12", "1|-1|2", "1|１|2"],
    "long ids": ["tax_num|bene_id|clm_id", f"1|{'9' * 18}|2", f"1|{'1' * 19}|2"],
    "repeats": ["tax_num|bene_id|clm_id|BENE_ID", "1|2|3|4"],
    "lacking": ["npi|bene_id|clm_id", "1|2|3"],
    "header only": ["tax_num|bene_id|clm_id"],
}


def write(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all warehouse tables. Omitted tables are empty and missing fields are null."""
    for table in SCHEMAS:
        arrow_table = pa.Table.from_pylist(
            rows_by_table.get(table, []), build_arrow_schema(table)
        )
        pq.write_table(arrow_table, table_path(str(folder), table))
    return str(folder)


def build_arrow_schema(table: str) -> pa.Schema:
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    return pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate random low-cardinality rows with many ties, duplicates and near-threshold counts."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.07 else value

    def generate_tin():
        skewed_tin = WELL_FORMED_TINS[int(len(WELL_FORMED_TINS) * rng.random() ** 4)]
        candidates = [skewed_tin, "000000000", "", rng.choice(MALFORMED_TINS)]
        return maybe_null(rng.choices(candidates, [20, 2, 2, 3])[0])

    def generate_date():
        quarter_start = date(
            rng.choice([2023, 2024, 2024, 2025, 2025]), rng.choice([1, 4, 7, 10]), 1
        )
        return quarter_start + timedelta(rng.choice([-1, 0, 0, 1, 45]))

    def generate_claim_row():
        service_date = generate_date()
        load_delay = timedelta(rng.choice([-3, 0, 1, 30, 31, 90, 91, 180, 181, 400]))
        load_time = rng.choice([datetime.min.time(), datetime.max.time()])
        return {
            "clm_id": maybe_null(rng.randrange(400)),
            "line_num": maybe_null(rng.randrange(1, 3)),
            "bene_id": maybe_null(rng.randrange(-2, 90)),
            "tax_num": generate_tin(),
            "owng_prvdr_tin_num": generate_tin(),
            "npi": maybe_null(int(8 * rng.random() ** 2)),
            "service_cd": maybe_null(rng.choice(["A1", "A2", "B1", "C9", "é7", ""])),
            "clm_thru_dt": maybe_null(service_date),
            "pmt_amt": maybe_null(
                Decimal(rng.choice(["0", "-5.25", "5.25", "70.10", "9999999999.99"]))
            ),
            "remarks": rng.choice(REMARKS),
            "load_ts": datetime.combine(service_date + load_delay, load_time),
        }

    def generate_claim_rows(count):
        rows = [generate_claim_row() for _ in range(count)]
        reloaded_rows = [
            {**row, "load_ts": row["load_ts"] + timedelta(100)} for row in rows[-20:]
        ]
        return rows + rows[:20] + reloaded_rows

    # Short-lived practices with a small pool of providers that move from one TIN to the next.
    short_lived_practice_rows = [
        {
            **generate_claim_row(),
            "tax_num": f"5000000{practice_index:02d}",
            "npi": rng.choice([0, 0, 20, 21, 22, 23]),
            "clm_thru_dt": date(2024, 1, 1)
            + timedelta(practice_index // 2 * 30 + rng.randrange(2)),
        }
        for practice_index in range(30)
        for _ in range(rng.randrange(1, 6))
    ]
    adjustments = [
        {
            **generate_claim_row(),
            "adj_id": adj_id,
            "action_cd": rng.choice(["U", "U", "U", "D", "D", "D", "d", "HOLD", None]),
            "new_tax_num": generate_tin(),
            "adj_ts": datetime(2025, rng.randrange(1, 4), 1),
        }
        for adj_id in range(500)
    ]
    numeric_tins = [
        None,
        -1,
        0,
        1,
        1,
        2,
        23,
        24,
        777,
        777,
        999999999,
        1000000000,
        10000000001,
    ]
    provider_names = [None, "", 'Ada "Doc" Example, MD ', "ÉLO\\ÏSE \n\t\U0001f600"]
    return {
        "carrier_lines": generate_claim_rows(500) + short_lived_practice_rows,
        "facility_claims": generate_claim_rows(100),
        "clinic_claims": generate_claim_rows(150),
        "archive_claims": [
            {**generate_claim_row(), "tax_num": rng.choice(numeric_tins)}
            for _ in range(150)
        ],
        "claim_adjustments": adjustments + adjustments[:30],
        "landing_lines": [
            {"file_name": file_name, "line_no": line_no, "raw_line": line}
            for file_name, lines in LANDING_FILES.items()
            for line_no, line in enumerate(lines, start=1)
        ]
        + [{"file_name": "headless", "line_no": 2, "raw_line": "1|2|3"}],
        "members": [
            {
                "bene_id": bene_id,
                "state_cd": maybe_null(
                    rng.choices(["01", "", "a/b c", "unknown"], [6, 3, 3, 1])[0]
                ),
                "county_cd": maybe_null(rng.choice(["C1", "C1", "C2", "*"])),
            }
            for bene_id in range(80)
        ],
        "member_links": [
            {
                "old_bene_id": maybe_null(rng.randrange(110)),
                "new_bene_id": maybe_null(rng.randrange(110)),
            }
            for _ in range(60)
        ],
        "providers": [
            {
                "npi": npi,
                "prvdr_name": provider_names[npi % 4],
                "specialty": maybe_null(rng.choice("ab")),
            }
            for npi in range(1, 7)
        ],
        "enrollments": [
            {
                "npi": maybe_null(rng.randrange(9)),
                "ein": generate_tin(),
                "begin_dt": maybe_null(generate_date()),
                "end_dt": rng.choice([None, generate_date(), generate_date()]),
            }
            for _ in range(120)
        ],
        "catalog_columns": [
            {
                "table_catalog": catalog,
                "table_schema": schema,
                "table_name": f"claims_{table_index}",
                "column_name": column,
                "data_type": rng.choice(["STRING", "BIGINT"]),
            }
            for catalog in ("extracts", "Extracts")
            for schema in ("rif2024", "rif2025", "rif2025_old")
            for table_index in range(6)
            for column in COLUMN_NAMES
            if rng.random() < 0.7
        ],
    }
