"""Small random tables with many nulls, duplicates, ties and boundary values.

All names, tax ids and addresses are synthetic, and the malformed strings are intentional.
"""

import json
import re
from datetime import date, datetime, timedelta
from random import Random

from tendertrace.functions.addresses import RESPONSE_FIELDS
from tendertrace.model import AMOUNT_COLUMNS, DATE_COLUMNS
from tests.building import make_registry_row

ROOTS = [f"{i:02d}345678" for i in range(28)]
PEOPLE = [f"0000000{i:04d}" for i in range(60)]
AGENCIES = ["A1", "A1", "A1", "A2", "a2", "", " A3", "Á4", "A5", f"{ROOTS[0]}000100"]
VALUES = [
    None,
    0,
    -50,
    0.01,
    2500,
    4999.99,
    5000,
    5000.01,
    9000,
    9999.99,
    10000,
    10999.99,
    11000,
    20000,
    49999.99,
]
NAMES = [
    *(
        None,
        "",
        "Curto",
        "Comércio Azul Ltda",
        "COMERCIO  AZUL LTDA.",
        "Comércio Azul Ltda",
        "Comercio Azuul Ltda",
    ),
    *(
        "Comercio Azul Ltd",
        "Vomercio Azul Ltda",
        "ComercioAzul Ltda",
        "Comercio Azlu Ltda",
        "Papelaria Verde",
        "& - &",
    ),
]
WORDS = [
    "compra",
    "de",
    "papel",
    "PAPEL",
    "café",
    "café",
    "açúcar",
    "tinta",
    "lote",
    "1",
    '"a,b"',
    "x\r\ny",
    "—",
]
BAD_DATES = [
    "None",
    "",
    "2026-02-30",
    "2026-07",
    "31/07/2026",
    " 2025-01-05",
    "2025-01-05\n",
    "2025-1-5",
    None,
]
START = datetime(2025, 1, 1)


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    branches = [
        f"{root}{branch:04d}00"
        for root in ROOTS
        for branch in range(1, rng.choice([2, 2, 2, 2, 3, 5]))
    ]
    formatted = [
        re.sub(r"(..)(...)(...)(....)", r"\1.\2.\3/\4-", tax_id)
        for tax_id in rng.sample(branches, 3)
    ]
    padded = [pattern.format(branches[0]) for pattern in (" {}", "{} ", "\t{}")]
    ids = [
        *branches,
        *formatted,
        *padded,
        PEOPLE[1],
        "000.000.000-01",
        "EX-0000001",
        ROOTS[1],
        "",
        "no digits",
    ]
    gen = _RandomRowGenerator(
        rng, ids, regulars=[ids[0], padded[0], *rng.sample(branches, 4)]
    )
    shared_partner_rows = [
        {"root": tax_id[:8], "partner_id": PEOPLE[2]} for tax_id in gen.regulars[2:]
    ]
    rows_by_table = {
        "agency_units": [
            gen.unit(agency) for agency in AGENCIES for _ in range(rng.randint(1, 2))
        ],
        "suppliers": [
            {"supplier_id": id_, "supplier": gen.name(), "legal_name": gen.name()}
            for id_ in ids
        ],
        "methods": [
            {"method_id": i, "method": name}
            for i, name in enumerate(["", "Pregão", None, "Livre"])
        ],
        "facts": gen.copies([gen.contract(f"c{i}") for i in range(260)]),
        "feed": [gen.feed_row(i) for i in rng.sample(range(-20, 140), 160)],
        "registry": gen.copies(
            [gen.site(tax_id) for tax_id in branches if rng.random() < 0.9]
        ),
        "responses": [
            gen.response(i, [*branches, PEOPLE[1]]) for i in rng.sample(range(60), 60)
        ],
        "partners": gen.copies(
            [*(gen.partner() for _ in range(55)), *shared_partner_rows]
        ),
        "bids": gen.copies([bid for i in range(70) for bid in gen.tender(f"t{i}")]),
        "manual_links": gen.copies(
            [{"src": gen.anyone(), "dst": gen.anyone()} for _ in range(24)]
        ),
        "delete_requests": [gen.deletion(i) for i in range(40)],
        "requests": [gen.request(i) for i in range(140)],
        "outcomes": [gen.outcome(i) for i in rng.sample(range(50), 50)],
    }
    for bid in rows_by_table["bids"]:
        bid |= {"agency_id": gen.agency(), "bid_value": gen.one_of(*VALUES)}
    for deletion in rows_by_table["delete_requests"]:
        deletion["requested_at"] = gen.one_of(*rows_by_table["feed"])["received_at"]
    return rows_by_table


class _RandomRowGenerator:
    def __init__(self, rng: Random, ids: list[str], regulars: list[str]):
        self.random = rng
        self.ids = ids
        self.regulars = regulars

    def one_of(self, *choices):
        return self.random.choice(choices)

    def copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def name(self):
        return self.one_of(*NAMES)

    def anyone(self):
        return self.one_of(*self.ids, None, "stranger")

    def supplier(self):
        return self.one_of(self.anyone(), self.one_of(*self.regulars))

    def agency(self):
        return self.one_of(*AGENCIES, *AGENCIES, None, "stranger")

    def day(self):
        days = self.one_of(
            0, 0, 7, 30, 31, 60, 90, 91, 420, None, *self.random.sample(range(130), 8)
        )
        return None if days is None else date(2024, 11, 15) + timedelta(days)

    def unit(self, agency_id: str) -> dict:
        return {
            "agency_id": agency_id,
            "agency": self.name(),
            "unit_code": self.one_of(None, "01", "2"),
            "unit_name": "U",
        }

    def contract(self, contract_id: str | None) -> dict:
        subject = " ".join(self.random.choices(WORDS, k=self.one_of(0, 1, 2, 4, 9, 20)))
        return {
            "contract_id": contract_id,
            "contract_no": self.one_of(None, "", "007", " 1 "),
            "category": self.one_of(None, "", "Obras", "obras"),
            "subject": self.one_of(None, *[subject] * 9),
            "agency_id": self.agency(),
            "supplier_id": self.supplier(),
            "method_id": self.one_of(None, 9, *[0, 1, 2] * 8),
            **{
                column: self.one_of(*VALUES, *VALUES, *VALUES, "9999999999999999.99")
                for column in AMOUNT_COLUMNS
            },
            **{column: self.day() for column in DATE_COLUMNS},
        }

    def feed_row(self, feed_id: int) -> dict:
        row = self.contract(
            self.one_of(
                None, *(f"c{self.random.randrange(230, 360)}" for _ in range(19))
            )
        )
        if feed_id % 3 == 0:
            row |= {"agency_id": AGENCIES[0], "supplier_id": self.regulars[0]}
        dates = {
            column: self.one_of(self.one_of(*BAD_DATES), *[str(row[column])] * 6)
            for column in DATE_COLUMNS
        }
        received_at = START + timedelta(
            days=feed_id // 2 + self.one_of(*[0] * 20, 900, -60), hours=23
        )
        return row | dates | {"feed_id": feed_id, "received_at": received_at}

    def site(self, tax_id: str) -> dict:
        if self.random.random() < 0.1:
            return make_registry_row(
                tax_id,
                self.one_of(None, " "),
                "1",
                street_type=None,
                town=self.one_of(None, "", " "),
            )
        street = self.one_of(
            "São João", "São João", "SAO JOAO", "São  João ", "B", "C", "D", "E"
        )
        return make_registry_row(
            tax_id,
            street,
            self.one_of("12", "12", "12", "012", "14", "15", "12A", "40", None),
        )

    def response(self, response_id: int, tax_ids: list[str]) -> dict:
        address = self.site(tax_ids[0]) | {
            "house_number": self.one_of(12, "12", None),
            "street_type": "\tRua",
        }
        body = json.dumps(
            {field: address[column] for column, field in RESPONSE_FIELDS.items()}
            | {"more": [{"uf": "no"}]}
        )
        return {
            "response_id": response_id,
            "tax_digits": self.one_of(*tax_ids),
            "fetched_at": START,
            "status": self.one_of(None, 404, *[200] * 12),
            "body": self.one_of(
                None, "", "{}", "null", body[:-1], f"{body}x", f"[{body}]", *[body] * 25
            ),
        }

    def partner(self) -> dict:
        company_id = (
            f"{self.one_of(*ROOTS[:8], '99999999')}000{self.random.randrange(4)}00"
        )
        person_ids = (*PEOPLE[:2], *self.random.sample(PEOPLE, 5))
        partner_id = self.one_of(None, "", "x", *person_ids, *[company_id] * 5)
        return {
            "root": self.one_of(*ROOTS[:8], *ROOTS, "99999999"),
            "partner_id": partner_id,
        }

    def tender(self, tender_id: str) -> list[dict]:
        bidders = [
            self.supplier() for _ in range(self.one_of(1, 2, 3, 3, 4, 4, 5, 6, 20))
        ]
        return [
            {
                "tender_id": tender_id,
                "supplier_id": bidder,
                "held_on": self.one_of(None, self.day()),
                "won": bidder != self.regulars[-1] and self.one_of(None, False, True),
            }
            for bidder in bidders
        ]

    def deletion(self, delete_id: int) -> dict:
        label = self.one_of(
            "agency", "supplier", "method", "contract", "Contract", None
        )
        key = self.one_of(
            self.agency(),
            self.anyone(),
            self.one_of("1", "02", " 2"),
            f"c{self.random.randrange(300)}",
        )
        return {"delete_id": delete_id, "label": label, "node_key": key}

    def outcome(self, audit_id: int) -> dict:
        outcome = self.one_of(
            "confirmed", "confirmed", "cleared", "inconclusive", "Cleared", None
        )
        return {
            "audit_id": audit_id,
            "closed_at": START,
            "supplier_id": self.supplier(),
            "outcome": outcome,
        }

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "asked_at": START,
            "kind": self.one_of(
                "period", "search", "path", "path", "path", "path", "network", "other"
            ),
            "agency_id": self.one_of(None, self.agency()),
            "supplier_id": self.anyone(),
            "target_id": self.anyone(),
            "date_from": self.day(),
            "date_to": self.day(),
            "term": self.one_of(
                self.name(), "ltda", "azul COMÉRCIO", "azul azul", "azul verde", "az"
            ),
        }
