"""Random input tables with many edge cases: ties, duplicates, skewed keys and malformed text.

All data, including the deliberately corrupted JSON and CSV, is synthetic.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from docketlake import schemas
from tests import rows

# Daylight saving time starts in New York on this night, skipping 02:00 to 03:00.
DST_NIGHT_START = datetime(2025, 3, 9, 1)

COMPANIES = [
    *["Alder Bank"] * 6,
    *("Birch, Inc.", "Birch Inc", "ALD", "Crédit Öst", "Zeta", "𝒵eta", "ｚ"),
]
EDGE_CASE_COMPANIES = [
    None,
    "",
    " ",
    "alder bank",
    "Alder Bank ",
    'The "Q" Co',
    "#1 Fund",
    "x" * 400,
]
CIKS = ["0000000042"] * 5 + ["42", "0000000007", "8", "0000000009", "0000000010", "11"]
EDGE_CASE_CIKS = [
    None,
    "",
    "0000000000",
    "0",
    "unknown",
    "00x",
    " 42",
    "42\n",
    "12345678901",
    "٤٢",
]
FORMS = ["10-K"] * 5 + ["10-K/A"] * 2 + ["10-Q"] * 3 + ["8-K", "4"]
EDGE_CASE_FORMS = [None, "", "10-k", "10-K ", " "]
DATES = [
    f"{year}-{day}"
    for year in (2017, 2020, 2023, 2024, 2025)
    for day in ("02-01", "02-15", "02-28", "12-31")
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        " ",
        "n/a",
        "2024-2-5",
        "2025-02-3",
        "2024-02-29",
        "2023-02-29",
        "2024-13-01",
    ),
    *(
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2024-02-15\n",
        " 2024-02-15",
    ),
    *(
        "2024-02-15T00:00:00",
        "15/02/2024",
        "2024-02",
        "12024-02-15",
        "２０２４-02-15",
        "2024-0-1",
    ),
]
EDGE_CASE_ACCESSIONS = [
    None,
    "",
    "-",
    "000000004224000001",
    "0000000000-00-000000",
    "a-1",
    "A-1",
    "a-1 ",
]
DOCUMENTS = [
    "report.htm",
    "alder-20231231.htm",
    "form10k.htm",
    "cik-42.htm",
    "CIK 7 8 cik9",
]
EDGE_CASE_DOCUMENTS = [
    None,
    "",
    'a "b", c',
    "a\\b\\",
    "a\nb",
    "a\r\nb",
    "a\r",
    " a ",
    "y" * 5000,
]
YEARS = ["2023", "2024", "2024", "2025"]
EDGE_CASE_YEARS = [None, "", "FY24", "0024", "20245", "2024\n", "-202"]
TEXT_FRAGMENTS = [
    *(
        "cik",
        "CIK",
        "Central Index Key",
        "recikle",
        "ciK",
        " ",
        " ",
        "\n",
        "=",
        "_",
        "é",
    ),
    *("42", "0000000007", "12345678901", "8", " " * 23, "📎" * 23, "." * 46),
]
TABLE_COLUMNS = {
    "filings": (schemas.RAW, schemas.RAW_PARTITION_KEYS),
    "curated_filings": (schemas.CURATED_SCHEMA, schemas.CURATED_PARTITION_KEYS),
    "refined_filings_by_year": (schemas.YEAR_ROLLUP_SCHEMA, ()),
    "by_filer": (schemas.FILING_SCHEMA, ("cik",)),
}


class RandomDataGenerator(random.Random):
    def pick(self, common_values, edge_cases, chance=0.15):
        return self.choice(edge_cases if self.random() < chance else common_values)

    def time(self, steps=12, minutes=30):
        jitter = timedelta(microseconds=self.pick([0], [1, -1]))
        return (
            DST_NIGHT_START
            + timedelta(minutes=minutes * self.randrange(steps))
            + jitter
        )

    def accession(self, serials):
        submitter_cik = self.choice(["0000000042", "0000000500"])
        accession_number = f"{submitter_cik}-24-{self.randrange(serials):06d}"
        return self.pick(
            [accession_number, accession_number, "0000000042-24-999999"],
            EDGE_CASE_ACCESSIONS,
        )

    def text(self):
        return "".join(self.choices(TEXT_FRAGMENTS, k=self.randrange(25)))

    def with_copies(self, records):
        with_duplicates = (
            records + self.choices(records, k=len(records) // 10) + [records[0]] * 20
        )
        return self.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    tables = {
        **_generate_source_tables(rng),
        **_generate_object_tables(rng),
        **_generate_access_tables(rng),
        "filings": rng.with_copies(
            [_generate_filing(rng, record_id) for record_id in range(900)]
        ),
        "tickers": [
            {"company": "Alder Bank", "ticker": "ALD"},
            {"company": "Birch, Inc.", "ticker": "BIR"},
            {"company": "Crédit Öst", "ticker": "BIR"},
            {"company": "Beta", "ticker": ""},
        ],
    }
    aliased_tables = {
        "uploaded_objects": tables["lake_objects"],
        "desk_requests": tables["query_requests"],
    }
    return tables | aliased_tables


def _generate_filing(rng, record_id):
    # Backdate every third record to the previous year so the models have history to train on.
    age = timedelta(days=0 if record_id % 3 else 100)
    return rows.make_filing(
        record_id,
        batch_id=rng.choice([1, 2, 2, 5, 5, 5, 9]),
        fetched_at=rng.time(steps=60) - age,
        company=rng.pick(COMPANIES, EDGE_CASE_COMPANIES),
        cik=rng.pick(CIKS, EDGE_CASE_CIKS),
        form_type=rng.pick(FORMS, EDGE_CASE_FORMS),
        filing_date=rng.pick(DATES, EDGE_CASE_DATES),
        accession_number=rng.accession(serials=60),
        primary_document=rng.pick(DOCUMENTS, EDGE_CASE_DOCUMENTS),
        filing_year=rng.pick(YEARS, EDGE_CASE_YEARS),
    )


def _generate_source_tables(rng):
    def generate_filing_arrays():
        n = rng.randrange(20)
        generators = {
            "form": lambda: rng.pick(FORMS, EDGE_CASE_FORMS),
            "filingDate": lambda: rng.pick(DATES, EDGE_CASE_DATES),
            "accessionNumber": lambda: rng.accession(serials=100),
            "primaryDocument": lambda: rng.pick(DOCUMENTS, EDGE_CASE_DOCUMENTS),
        }
        return {
            key: [generate_value() for _ in range(n + rng.pick([0], [-2, 2]))]
            for key, generate_value in generators.items()
            if rng.random() > 0.05
        }

    def generate_payload(content):
        text = json.dumps(
            content, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        invalid_payloads = [
            None,
            "",
            " ",
            "{}",
            "null",
            "[]",
            "<html>",
            text[:-1],
            text[:40],
            text + " x",
        ]
        return rng.pick([text], invalid_payloads, chance=0.25)

    def generate_file_entry():
        named_entry = {"name": f"page{rng.randrange(33)}"}
        return rng.pick([named_entry], [{}, {"name": None}, {"name": ""}])

    def generate_submission():
        recent = generate_filing_arrays()
        files = [generate_file_entry() for _ in range(rng.randrange(5))]
        return {"filings": {"recent": recent, "files": files}}

    filers = [
        rows.filer(i * 3, company=rng.pick(COMPANIES, EDGE_CASE_COMPANIES), cik=cik)
        for i in range(60)
        for cik in [
            rng.pick([f"{rng.randrange(50):010d}"] * 2 + [CIKS[0]], EDGE_CASE_CIKS)
        ]
    ]
    return {
        "filers": rng.sample(filers, len(filers)),
        "submissions": [
            rows.make_response(i, generate_payload(generate_submission()))
            for i in range(45)
        ],
        "history_pages": [
            {
                **rows.make_history_page(f"page{i}", {}),
                "payload": generate_payload(generate_filing_arrays()),
            }
            for i in range(30)
        ],
    }


def _generate_csv_content(rng):
    values_by_column = {
        "company": COMPANIES + EDGE_CASE_COMPANIES,
        "cik": CIKS + ["", "-5"],
        "primary_document": DOCUMENTS + EDGE_CASE_DOCUMENTS,
        "filing_date": DATES,
        "Agent CIK": ["7 8", "x9", ""],
        "size": ["1", "2.50", "-3"],
        "amended": ["true", "false", ""],
        "blank": [""],
        "CIK": ["1" * 19],
        "ingest_year": YEARS,
        'a, "b"': ["cik 1"],
        "": ["1."],
    }
    header = rng.choices(list(values_by_column), k=rng.randrange(2, 8))
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(header)
    for _ in range(rng.randrange(7)):
        record = [rng.choice(values_by_column[name]) for name in header]
        writer.writerow(
            rng.pick([record], [[], record[1:], [*record, "cik 5"]], chance=0.3)
        )
    content = buffer.getvalue()
    return rng.pick([content], [None, "", content.rstrip("\r\n")], chance=0.3)


def _generate_object_tables(rng):
    def generate_path():
        month = rng.pick(["02", "03", "12"], ["2", "13", "00", "002"])
        file_name = rng.pick(
            [f"{rng.randrange(15)}.csv"], ["a/b.csv", ".csv", "a.CSV", "a.csv\n", ""]
        )
        return rng.pick(
            [f"filings/ingest_year=2024/ingest_month={month}/{file_name}"],
            [
                f"filings/year=2024/month={month}/{file_name}",
                f"notes/{rng.randrange(20)}.txt",
                "_SUCCESS",
            ],
            chance=0.6,
        )

    zones = ["raw"] * 5 + ["curated", "curated", "refined", "results", "backup", "RAW"]
    versions = []
    for i in range(400):
        object_path = generate_path()
        is_delete_marker = rng.random() < 0.15
        content = (
            _generate_csv_content(rng) if object_path.endswith(".csv") else rng.text()
        )
        age = timedelta(days=rng.choice([0, 29, 30, 34, 35, 36, 89, 90, 364, 365]))
        versions.append(
            rows.make_object_version(
                i,
                content,
                lake_zone=rng.choice(zones),
                object_path=object_path,
                modified_at=rng.time(steps=4) - age,
                size_bytes=rng.pick([i], [None]),
                is_delete_marker=is_delete_marker,
            )
        )
    scan_delays = [
        timedelta(hours=h, microseconds=m) for h in (0, 5, 24) for m in (-1, 0, 1)
    ]
    ledger = [
        rows.make_scan_record(
            version["version_id"], version["modified_at"] + rng.choice(scan_delays)
        )
        for version in rng.choices(versions, k=250)
    ]
    policy_type = "Policy:IAMUser/S3BucketPublicAccessDisabled"
    findings = [
        rows.make_finding(
            i,
            created_at=rng.time() + timedelta(days=rng.choice([0, 200])),
            lake_zone=rng.pick(zones, [None]),
            version_id=rng.pick([rng.randrange(60), 3], [None, 999]),
            finding_type=rng.choice(
                [policy_type, policy_type.lower(), "SensitiveData:S3Object/Personal"]
            ),
            severity=rng.pick(
                ["Low", "Medium", "High"], [None, "high", ""], chance=0.4
            ),
            review_label=rng.choice(["actionable", "expected", "unsure", None]),
        )
        for i in range(250)
    ]
    return {
        "lake_objects": rng.sample(versions, len(versions)),
        "scan_ledger": rng.with_copies([*ledger, rows.make_scan_record(999)]),
        "findings": rng.with_copies(findings),
    }


def _generate_access_tables(rng):
    principals = ["analyst"] * 5 + [
        "director",
        "crawler",
        "Analyst",
        "",
        "ann",
        "bo",
        "cy",
    ]
    tables = ["curated_filings"] * 3 + [*TABLE_COLUMNS, "unknown"]
    known_columns = [
        "company",
        "company_standardised",
        "filing_date",
        "cik",
        "cik_masked",
        "year",
    ]

    def generate_column_names():
        column_names = [
            rng.pick(known_columns, [None, "CIK", "*", "nope"])
            for _ in range(rng.randrange(5))
        ]
        return rng.pick([column_names], [None], chance=0.2)

    events = [
        rows.make_grant_event(
            i,
            generate_column_names(),
            event_at=rng.time(steps=30),
            event_kind=rng.pick(["grant"], ["revoke", "revoke", "GRANT"], chance=0.3),
            principal_name=rng.choice(principals),
            table_name=rng.choice(tables),
            permission=rng.pick(["SELECT"], ["select", "DROP", "DESCRIBE"]),
        )
        for i in range(250)
    ]
    requests = [
        rows.make_read_request(
            i,
            generate_column_names(),
            requested_at=rng.time(steps=32),
            principal_name=rng.pick(principals, [None, "stranger"]),
            table_name=rng.pick(tables, [None]),
            filter_year=rng.choice([None, None, 2024, 2025, 1999]),
            filter_month=rng.choice([None, None, 2, 12, 13]),
        )
        for i in range(400)
    ]
    columns = [
        {
            "table_name": table,
            "column_ord": ordinal,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "is_partition_key": field.name in partition_keys,
        }
        for table, (schema, partition_keys) in TABLE_COLUMNS.items()
        for ordinal, field in enumerate(schema, start=1)
    ]
    return {
        "grant_events": rng.with_copies(events),
        "query_requests": rng.with_copies(requests),
        "catalog_columns": [{"column_id": i, **row} for i, row in enumerate(columns)],
    }
