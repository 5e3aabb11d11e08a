"""Small, random synthetic test tables with frequent edge-case values and key collisions."""

import json
import random
from datetime import datetime

from leadflow.schemas import CONTACT_COLUMNS, FLAG, TABLES, TIME
from leadflow.sources.crm import CONTACT_FIELDS

BLANKS = [None, "", " ", "\t", "\u3000\xa0"]
WORDS = [
    "Ann",
    "ann",
    " Ann ",
    "An n",
    "Bo",
    "Bö",
    "Bo\u0308",
    "Жан",
    "\U0001f600",
    "\uffee",
    'a"b,\nc',
]
PHONES = [
    "555-0100-1",
    "(555) 01001",
    "555.0100.2",
    "12345",
    "n/a",
    *(f"555-0200-{n}" for n in range(40)),
]
CRM_TIMES = [
    "2024-06-01T12:00:00.000+0000",
    "2024-06-01T17:30:00.000+0530",
    "2024-06-01T08:30:00.000-0330",
    "2024-06-01T23:30:00.500-0800",
    "2024-05-25T12:00:00.000+0000",
    "2023-03-12T02:30:00.000+0000",
    "2024-02-30T12:00:00.000+0000",
    "2024-06-01T12:00:00.000+0000\n",
    "2024-06-01",
    "soon",
]
TIMES = [
    None,
    datetime(2021, 1, 31, 23, 59, 59, 999999),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 6, 1, 12),
    datetime(2024, 6, 8, 11, 59, 59),
    datetime(2024, 6, 8, 12),
    datetime(2024, 7, 1),
    datetime(2025, 1, 1),
]
LABELS = ["Both", "Salesforce", "ERP", "erp export", "BOTH", "Import", "ERP "]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>",
    "{}",
    '{"records":null}',
    '{"records":[]}',
    "{'records':[{}]}",
]
IDS = [0, -3, 2**63 - 1, -(2**63), 2**40, *range(1, 36)]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)

    def generate_email():
        local_part = rng.choice(
            [
                "shared",
                "shared",
                *(a + b + c for a in "ab" for b in "abc" for c in ("", "a", "b", "é")),
            ]
        )
        template = rng.choice(
            ["{}@x.test"] * 6
            + ["{}@X.test", " {}@x.test", "{}@x.test ", "{}@x", "{}@@x.test"]
        )
        return template.format(local_part)

    generators = {
        "email": generate_email,
        "emailaddress": generate_email,
        "phone": lambda: rng.choice(PHONES),
        "phonenumber": lambda: rng.choice(PHONES),
        "id": lambda: rng.choice(["C1", "c1", "C1 ", *(f"C{n}" for n in range(30))]),
        "lastmodifieddate": lambda: rng.choice(CRM_TIMES),
        "source": lambda: rng.choice(LABELS),
        "countryregioncode": lambda: rng.choice(["AA", "BB", "CC"]),
    }

    def generate_value(field):
        if field.dataType == FLAG:
            return rng.choice([None, True, False, False])
        if field.dataType == TIME:
            return rng.choice(TIMES)
        if field.dataType.simpleString() != "string":
            return rng.choice([None, 1, 1, 99, *IDS])
        return (
            rng.choice(BLANKS)
            if rng.random() < 0.2
            else generators.get(field.name, lambda: rng.choice(WORDS))()
        )

    def generate_rows(table, key_values):
        key_field, *fields = TABLES[table]
        return [
            {
                key_field.name: key,
                **{field.name: generate_value(field) for field in fields},
            }
            for key in key_values
        ]

    def generate_response_body():
        def build_record(contact):
            fields = dict(zip(CONTACT_FIELDS, map(contact.get, CONTACT_COLUMNS)))
            fields |= {
                "attributes": {"type": "Contact"},
                "EmailAddress": generate_email(),
                "Extra": [1, {"Id": "x"}],
            }
            return dict(rng.sample(list(fields.items()), 14))

        records = [
            build_record(contact)
            for contact in generate_rows("crm_contacts", range(rng.randint(1, 6)))
        ]
        text = json.dumps(
            {"records": records},
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, 1]),
        )
        return rng.choice(
            [text] * 9
            + [
                text[:-1],
                text[:-2],
                text + "}",
                text + " x",
                f"[{text}]",
                f"{text},{text}",
            ]
        )

    tables = {
        name: generate_rows(name, rng.sample(IDS, 32))
        for name in ("erp_customers", "erp_persons", "erp_addresses")
    }
    for name in ("erp_emails", "erp_phones", "erp_address_links"):
        base_rows = generate_rows(name, rng.choices([99, *IDS], k=50))
        tables[name] = base_rows + rng.choices(base_rows, k=12)
    tables["erp_lookups"] = [
        {
            **row,
            "kind": rng.choice(["phonetype", "territory", "state", "country"]),
            "name": rng.choice(WORDS),
        }
        for row in generate_rows("erp_lookups", IDS)
    ]
    tables["erp_orders"] = generate_rows("erp_orders", rng.sample(range(-50, 500), 120))
    tables["crm_contacts"] = generate_rows("crm_contacts", IDS + list(range(100, 160)))

    bodies = [generate_response_body() for _ in range(20)]
    tables["crm_responses"] = [
        {
            "responseno": response_no,
            "fetchedat": TIMES[-1],
            "statuscode": rng.choice([200] * 8 + [500, None]),
            "body": body,
        }
        for response_no, body in zip(
            rng.sample(IDS, len(IDS)), bodies + bodies[:6] + MALFORMED_BODIES
        )
    ]

    def generate_distinct_emails(count):
        return list(dict.fromkeys(generate_email() for _ in range(count)))

    lead_emails = ["", " ", *generate_distinct_emails(40)]
    tables["leads"] = [
        {**row, "email": email}
        for row, email in zip(generate_rows("leads", range(-2, 200, 3)), lead_emails)
    ]
    batches = {
        -1: generate_distinct_emails(20),
        0: [*generate_distinct_emails(20), None, None, " "],
        2: [generate_email() for _ in range(40)] + BLANKS * 2,
        3: BLANKS,
        5: ["x" * 256, *generate_distinct_emails(10)],
        9: ["\U0001f600" * 255, *generate_distinct_emails(30)],
    }
    keys = [
        (batch_no, email) for batch_no, emails in batches.items() for email in emails
    ]
    records = generate_rows("lead_batches", rng.sample(range(-20, 400), len(keys)))
    tables["lead_batches"] = [
        {**row, "batchno": batch_no, "email": email}
        for row, (batch_no, email) in zip(records, keys)
    ]
    tables["lead_batches"] += [
        {**lead, "seq": 1000 + lead["leadid"], "batchno": 7}
        for lead in tables["leads"][::2]
    ]
    return tables
