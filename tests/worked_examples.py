"""Minimal synthetic inputs that cover each job's boundary conditions, with hand-computed expected rows."""

import json
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal

from pytest import approx

from tests.building import make_feed_rows, contract, make_registry_row

A, B, C, D, E = (f"{number:08d}000100" for number in range(1, 6))
A2 = "00000001000200"
A_DOTTED = "00.000.001/0001-00"
ANA, BOB = "00000000011", "00000000022"
DEFAULT_ADDRESS = "Rua A, 1 - Centro, Vila/XX"


@dataclass(frozen=True)
class Example:
    """Input tables and expected output for one job.

    ``columns`` is a space-separated list of column names. ``expected`` holds their values; row order is ignored.
    """

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def day(offset_days: int) -> date:
    return date(2026, 1, 1) + timedelta(offset_days)


def warehouse(*facts: dict, **tables: list[dict]) -> dict[str, list[dict]]:
    """Build input tables from fact rows and default dimensions, which ``tables`` can override or extend.

    The defaults are agencies X, Y and Z, suppliers A to E, a second branch of A, one individual, and two methods.
    """
    return {
        "facts": list(facts),
        "agency_units": [{"agency_id": agency_id} for agency_id in "XYZ"],
        "suppliers": ids(A, A2, B, C, D, E, ANA),
        "methods": [{"method_id": 1}, {"method_id": 2}],
    } | tables


def ids(*supplier_ids: str) -> list[dict]:
    return [{"supplier_id": supplier_id} for supplier_id in supplier_ids]


def make_same_street_establishments(street_numbers: dict[str, str]) -> list[dict]:
    return [
        make_registry_row(tax_id, "A", number)
        for tax_id, number in street_numbers.items()
    ]


def make_manual_edges(*pairs: tuple[str, str]) -> list[dict]:
    return [{"src": src, "dst": dst} for src, dst in pairs]


def make_partners(*pairs: tuple[str, str | None]) -> list[dict]:
    return [
        {"root": company_id[:8], "partner_id": partner_id}
        for company_id, partner_id in pairs
    ]


def make_tenders(*bidder_lists: list[str]) -> list[dict]:
    """Build bid rows for tenders t0, t1, ..., held on consecutive days and each won by its first bidder."""
    return [
        {
            "tender_id": f"t{n}",
            "agency_id": "X",
            "held_on": day(n),
            "supplier_id": bidder,
            "bid_value": 10 + rank,
            "won": not rank,
        }
        for n, bidders in enumerate(bidder_lists)
        for rank, bidder in enumerate(bidders)
    ]


def make_response_body(street_name: str = "A") -> str:
    address_fields = {
        "logradouro": street_name,
        "numero": 1,
        "bairro": "Centro",
        "municipio": "Vila",
        "uf": "XX",
    }
    return json.dumps({"descricao_tipo_de_logradouro": "Rua"} | address_fields)


def make_api_responses(*responses: tuple[str, int | None, str]) -> list[dict]:
    columns = ("response_id", "tax_digits", "status", "body")
    return [
        dict(zip(columns, (response_id, *response)))
        for response_id, response in enumerate(responses, start=1)
    ]


def make_timestamp(minute: int) -> datetime:
    return datetime(2026, 7, 1, 0, minute)


# Agency X spends 100 in total: 30 and 20 with the branches of A, and 50 with B. Agency Y's contracts sum to zero.
SAMPLE_CONTRACTS = (
    contract("1", "X", A, 30, day(0)),
    contract("2", "X", A, None, day(0)),
    contract("3", "X", A2, 20, day(0)),
    contract("4", "X", B, 50, day(0)),
    contract("5", "Y", A, 5, day(0)),
    contract("6", "Y", C, -5, day(0)),
)
# A path covering every link type: A2 - A - B - C - D - E. A and its branch A2 do not get a shared-partner link.
SUPPLIER_CHAIN_TABLES = {
    "registry": make_same_street_establishments({A: "1", B: "1"})
    + [make_registry_row(C, "B", "7"), make_registry_row(D, "B", "9")],
    "partners": make_partners((A, ANA), (B, ANA), (B, BOB), (C, BOB)),
    "manual_links": make_manual_edges((E, D), (E, E), (E, "nobody")),
}

EXAMPLES = {
    "denormalize_contracts": Example(
        warehouse(
            *[contract("1", "X", A, 1, None)] * 2,
            contract("2", "X", f" {A}", 1, None),
            agency_units=[{"agency_id": "X", "unit_code": code} for code in "uv"],
        ),
        "contract_id unit_code",
        [("1", "u"), ("1", "u"), ("1", "v"), ("1", "v")],
    ),
    "top_multi_agency_suppliers": Example(
        warehouse(
            *SAMPLE_CONTRACTS,
            contract("7", None, B, 1, None),
            *(contract(agency, agency, "unknown", None, None) for agency in "XY"),
        ),
        "position supplier_id n_agencies total_value",
        [(1, "unknown", 2, None), (2, A, 2, 35)],
    ),
    "clean_suppliers": Example(
        {
            "suppliers": [
                {"supplier_id": f" {A_DOTTED} ", "supplier": "n", "legal_name": ""},
                {"supplier_id": f"\t{A[1:]}", "supplier": "n"},
            ]
        },
        "supplier_id tax_digits person_type name",
        [(A_DOTTED, A, "PJ", ""), (f"\t{A[1:]}", A[1:], "PF", "n")],
    ),
    "clean_contracts": Example(
        {
            "feed": make_feed_rows(
                contract("1", "X", A, None, "2024-02-29", ends_on=""),
                contract(None, "X", A, -1, "2026-02-29", starts_on="None"),
            )
        },
        "feed_id total_value signed_on n_bad_dates",
        [(1, 0, date(2024, 2, 29), 1), (2, -1, None, 2)],
    ),
    "registry_addresses": Example(
        {
            "registry": [
                *make_same_street_establishments({A: "1"}) * 2,
                make_registry_row(B, None, None, street_type=None, district=None),
                make_registry_row(C, " ", "1", street_type=None, town=""),
            ]
        },
        "tax_digits address",
        [(A, DEFAULT_ADDRESS), (B, ",  - , Vila/XX"), (C, None)],
    ),
    "payload_addresses": Example(
        {
            "responses": make_api_responses(
                *(
                    (A, 200, make_response_body()),
                    (B, 404, make_response_body()),
                    (B, 200, make_response_body()),
                ),
                *(
                    (C, 200, '{"uf":"X"}'),
                    (D, 200, '{"uf":"XX"}'),
                    (E, 200, make_response_body() + '],"x":[1'),
                    (A2, 200, make_response_body() + '},"x":{"y":1'),
                ),
            )
        },
        "tax_digits status address",
        [
            (A, 200, DEFAULT_ADDRESS),
            (B, 404, None),
            (C, 200, None),
            (D, 200, ",  - , /XX"),
            (E, 200, None),
            (A2, 200, None),
        ],
    ),
    "enrich_addresses": Example(
        {
            "suppliers": ids(A_DOTTED, A2),
            "registry": make_same_street_establishments({A: "1"}) * 2,
        },
        "supplier_id in_registry address",
        [(A_DOTTED, True, DEFAULT_ADDRESS), (A2, False, None)],
    ),
    "contract_quality_report": Example(
        warehouse(
            *[
                contract(
                    "1",
                    "X",
                    A,
                    0,
                    day(1),
                    published_on=day(0),
                    starts_on=day(1),
                    ends_on=day(0),
                )
            ]
            * 3,
            contract(
                "2",
                "X",
                A,
                0.01,
                day(1),
                published_on=day(1),
                starts_on=day(1),
                ends_on=day(1),
            ),
            contract("3", None, A, None, None),
        ),
        "agency_id n_contracts n_copies no_value not_positive undated"
        " ends_before_start published_before_signing max_lag_days",
        [("X", 2, 2, 0, 1, 0, 1, 1, 0), (None, 1, 0, 1, 0, 1, 0, 0, None)],
    ),
    "load_census": Example(
        warehouse(
            contract("1", "X", "EX-1", 1, None),
            contract("2", "nobody", "EX-1", 1, None),
            suppliers=ids("EX-1", "ex-2", " 1", "1"),
        ),
        "prefix n_total",
        [("", 8), ("1", 2), ("EX-", 1), *((digit, 0) for digit in "023456789")],
    ),
    "ingest_summary": Example(
        warehouse(
            *SAMPLE_CONTRACTS,
            registry=make_same_street_establishments({A: "1", B: "1", D: "1"}),
            responses=make_api_responses((C, 200, make_response_body())),
        ),
        "source n_contracts n_suppliers n_with_address n_links",
        [("registry", 6, 4, 4, 1), ("lookup", 6, 4, 1, 0)],
    ),
    "address_source_agreement": Example(
        warehouse(
            registry=make_same_street_establishments(dict.fromkeys([A, B, C, D], "1")),
            responses=make_api_responses(
                (A, 200, make_response_body()),
                (B, 200, make_response_body("á ")),
                (C, 200, make_response_body("B")),
                (E, 200, make_response_body()),
            ),
        ),
        "tax_digits verdict",
        [
            (A, "equal"),
            (B, "spelling"),
            (C, "different"),
            (D, "registry_only"),
            (E, "lookup_only"),
            (A2, "neither"),
        ],
    ),
    "duplicate_supplier_ids": Example(
        warehouse(*SAMPLE_CONTRACTS, suppliers=ids(A, A_DOTTED, A2, "123", "1-23")),
        "supplier_id n_spellings n_contracts party_contracts",
        [(A, 2, 3, 3), (A_DOTTED, 2, 0, 3)],
    ),
    "load_graph_lookups": Example(
        warehouse(
            *(
                contract("1", "X", A, 9, None),
                contract("2", "Y", f"{A} ", None, None),
                contract("3", "X", B, 1, None),
            ),
            suppliers=[
                {"supplier_id": A, "legal_name": "bare"},
                {"supplier_id": f"{A} ", "legal_name": "padded"},
                *ids(B, C),
            ],
            responses=make_api_responses(
                *((tax_id, 200, make_response_body()) for tax_id in (A, B, C))
            ),
        ),
        "supplier_id supplier address n_contracts n_agencies total_value n_links",
        [
            (A, "padded", DEFAULT_ADDRESS, 2, 2, 9, 1),
            (B, None, DEFAULT_ADDRESS, 1, 1, 1, 1),
        ],
    ),
    "load_mapped_source": Example(
        warehouse(
            *SAMPLE_CONTRACTS[:4],
            contract("5", "Y", A, -1, day(9), method_id=1),
            registry=make_same_street_establishments({A: "1", B: "1", C: "1"}),
        ),
        "supplier_id n_links n_contracts n_agencies n_methods total_value last_signed",
        [
            (A, 1, 3, 2, 2, 29, day(9)),
            (A2, 0, 1, 1, 1, 20, day(0)),
            (B, 1, 1, 1, 1, 50, day(0)),
        ],
    ),
    "load_tender_graph": Example(
        warehouse(
            bids=[
                *make_tenders([B, "nobody"]),
                {
                    "tender_id": "t0",
                    "agency_id": "W",
                    "supplier_id": B,
                    "bid_value": 3,
                    "held_on": day(-1),
                },
            ],
            partners=[
                *make_partners((A, ANA), (B, "")),
                {"root": A[:8], "partner_id": ANA, "joined_on": day(5)},
            ],
        ),
        "src rel dst dated_on best_bid won",
        [
            (B, "ENTERED", "t0", day(-1), 3, True),
            ("X", "HELD", "t0", day(-1), None, None),
            *((ANA, "PARTNER_OF", branch, day(5), None, None) for branch in (A, A2)),
        ],
    ),
    "top_findings": Example(
        warehouse(
            *SAMPLE_CONTRACTS,
            contract("7", "X", B, 1, day(30)),
            contract("8", "Y", C, 1, day(31)),
        ),
        "finding position supplier_id contract_id_2 measure",
        [
            ("multi_agency", 1, A, None, 2),
            ("split_pair", 1, A, "2", 0),
            ("split_pair", 2, B, "7", 30),
        ],
    ),
    "agency_risk_report": Example(
        warehouse(
            *SAMPLE_CONTRACTS,
            contract("7", "X", A, 10_000, day(30)),
            registry=make_same_street_establishments({A: "1", B: "1"}),
            manual_links=make_manual_edges((B, A), (B, C)),
        ),
        "agency_id n_contracts n_suppliers total_value n_linked_pairs n_repeat_pairs n_split_pairs split_value",
        [("X", 5, 3, 10_100, 1, 3, 1, 30), ("Y", 2, 2, 0, 0, 0, 0, 0)],
    ),
    "agency_contracts_in_period": Example(
        warehouse(
            *(contract(str(n), "X", A, n or None, day(n)) for n in range(4)),
            contract("undated", "X", A, 9, None),
            requests=[
                {
                    "request_id": n,
                    "kind": "period",
                    "agency_id": "X",
                    "date_from": date_from,
                    "date_to": date_to,
                }
                for n, (date_from, date_to) in enumerate(
                    [(day(1), day(2)), (None, day(1)), (day(2), day(1))]
                )
            ],
        ),
        "request_id position contract_id",
        [(0, 1, "2"), (0, 2, "1"), (1, 1, "0"), (1, 2, "1")],
    ),
    "repeat_pairs_subgraph": Example(
        warehouse(
            contract("2", "X", A, 10**6, day(0)),
            contract("1", "X", A, 1, day(30)),
            contract("3", "X", A, 1, day(61)),
        ),
        "contract_id_1 src rel dst",
        [
            ("1", "X", "AWARDED", "1"),
            ("1", "X", "AWARDED", "2"),
            ("1", A, "SUPPLIED", "1"),
            ("1", A, "SUPPLIED", "2"),
        ],
    ),
    "normalized_address_links": Example(
        warehouse(
            registry=[
                make_registry_row(*establishment, "1")
                for establishment in [
                    (A, "São Paulo"),
                    (B, "São Paulo"),
                    (C, "SAO  PAULO."),
                    (D, "S Paulo"),
                ]
            ]
        ),
        "src dst address_key",
        [
            (A, C, "rua sao paulo 1 centro vila xx"),
            (B, C, "rua sao paulo 1 centro vila xx"),
        ],
    ),
    "near_address_links": Example(
        warehouse(
            registry=[
                *make_same_street_establishments(
                    {A: "14", B: "012", C: "12", D: "15", E: "13A"}
                ),
                make_registry_row(A2, "a", "13"),
            ]
        ),
        "src dst number_gap",
        [(A, B, 2), (A, C, 2), (A, D, 1)],
    ),
    "corporate_group_links": Example(
        {"suppliers": ids(A, A2, A_DOTTED, A[:11], B)},
        "src dst same_branch",
        [(A_DOTTED, A, True), (A_DOTTED, A2, False), (A, A2, False)],
    ),
    "shared_partner_links": Example(
        warehouse(
            partners=make_partners(
                (A, ANA),
                (A, ANA),
                (A, BOB),
                (B, ANA),
                (B, BOB),
                (C, ""),
                (D, ""),
                (C, None),
                (D, None),
                (E, A),
            )
        ),
        "src dst n_partners",
        [(A, B, 2), (A2, B, 2)],
    ),
    "lookalike_supplier_names": Example(
        {
            "suppliers": [
                {"supplier_id": supplier_id, "supplier": name}
                for supplier_id, name in [
                    (A, "Papel Azul"),
                    (A2, "PAPÉL  AZUL"),
                    (B, "Papel Azuul"),
                    (C, "Papel Xzlu"),
                    (D, "Nove Nove"),
                    (E, "Nove Nove"),
                ]
            ]
        },
        "src dst edits",
        [(A, B, 1), (A2, B, 1)],
    ),
    "supplier_link_table": Example(
        warehouse(**SUPPLIER_CHAIN_TABLES),
        "src dst same_address near_address corporate_group shared_partner hand_entered n_kinds",
        [
            (A, A2, False, False, True, False, False, 1),
            (A, B, True, False, False, True, False, 2),
            (A2, B, False, False, False, True, False, 1),
            (B, C, False, False, False, True, False, 1),
            (C, D, False, True, False, False, False, 1),
            (D, E, False, False, False, False, True, 1),
        ],
    ),
    "explain_supplier_connection": Example(
        warehouse(
            **SUPPLIER_CHAIN_TABLES,
            requests=[
                {
                    "request_id": n,
                    "kind": "path",
                    "supplier_id": source,
                    "target_id": target,
                }
                for n, (source, target) in enumerate(
                    [(E, A), (A, A2), (ANA, ANA), (A, ANA), ("nobody", "nobody")]
                )
            ],
        ),
        "request_id hops path evidence",
        [
            (
                0,
                4,
                [E, D, C, B, A],
                [
                    "hand_entered",
                    "near_address",
                    "shared_partner",
                    "same_address,shared_partner",
                ],
            ),
            (1, 1, [A, A2], ["corporate_group"]),
            (2, 0, [ANA], []),
        ],
    ),
    "related_suppliers_exposure": Example(
        warehouse(*SAMPLE_CONTRACTS, **SUPPLIER_CHAIN_TABLES),
        "src dst agency_id kinds src_contracts dst_contracts src_value dst_value",
        [
            (A, A2, "X", ["corporate_group"], 2, 1, 30, 20),
            (A, B, "X", ["same_address", "shared_partner"], 2, 1, 30, 50),
            (A2, B, "X", ["shared_partner"], 1, 1, 20, 50),
        ],
    ),
    "shared_address_hubs": Example(
        warehouse(
            *SAMPLE_CONTRACTS,
            registry=make_same_street_establishments({A: "1", A2: "1", D: "1", B: "2"}),
        ),
        "address n_suppliers n_companies n_contracts n_agencies total_value n_common_agencies",
        [(DEFAULT_ADDRESS, 3, 2, 4, 2, 55, 1)],
    ),
    "split_episodes": Example(
        warehouse(
            *(
                contract(str(n), "X", A, value, day(n))
                for n, value in [
                    (0, 5000),
                    (30, 5000),
                    (60, None),
                    (75, 10_000),
                    (91, 9999),
                    (92, 2),
                    (123, 1),
                ]
            )
        ),
        "first_signed last_signed n_contracts total_value over_threshold",
        [(day(0), day(60), 3, 10_000, False), (day(91), day(92), 2, 10_001, True)],
    ),
    "split_rolling_totals": Example(
        warehouse(
            *(
                contract(str(n), "X", A, value, day(n))
                for n, value in [(0, 6000), (10, 4000), (30, 0.01), (31, 5999.99)]
            )
        ),
        "signed_on n_contracts window_value",
        [(day(30), 3, Decimal("10000.01"))],
    ),
    "split_across_linked_suppliers": Example(
        warehouse(
            *(
                contract("1", "X", B, 1, day(0)),
                contract("2", "X", A, None, day(30)),
                contract("3", "X", A, 1, day(31)),
            ),
            *(
                contract("4", "X", C, 9999, day(1)),
                contract("5", "X", C, 10_000, day(1)),
                contract("6", "Y", C, 1, day(1)),
            ),
            registry=make_same_street_establishments({A: "1", B: "1"}),
            manual_links=make_manual_edges((A, B), (C, B)),
        ),
        "contract_id_1 contract_id_2 supplier_id_1 supplier_id_2 gap_days combined_value",
        [("1", "2", B, A, 30, None), ("1", "4", B, C, 1, 10_000)],
    ),
    "split_within_group": Example(
        warehouse(
            *SAMPLE_CONTRACTS,
            contract("7", "X", A2, 1, day(31)),
            contract("8", "Y", A2, 10_000, day(0)),
        ),
        "contract_id_1 contract_id_2 combined_value root",
        [("1", "3", 50, A[:8]), ("2", "3", None, A[:8])],
    ),
    "split_same_subject": Example(
        warehouse(
            *(
                contract(str(n), "X", A, 1, day(0), subject=subject)
                for n, subject in enumerate(["a b c", "C, B, d", "a b e f", "-", "-"])
            )
        ),
        "contract_id_1 contract_id_2 similarity",
        [("0", "1", 0.5)],
    ),
    "similar_subject_pairs": Example(
        warehouse(
            *(
                contract(str(n), "X", supplier, 1, day(0), subject=subject)
                for n, (supplier, subject) in enumerate(
                    [(A, "a b c d"), (A, "a b c d"), (B, "É d c b a"), (C, "a b c")]
                )
            )
        ),
        "contract_id_1 contract_id_2 similarity",
        [("0", "2", 0.8), ("1", "2", 0.8)],
    ),
    "bid_rotation": Example(
        warehouse(
            bids=make_tenders(
                [A, B],
                [A, B],
                [E, A, B],
                [B, A],
                [C, D],
                [C, D],
                [C, D],
                [D, C],
                [A, C],
                [C, A],
            ),
            partners=make_partners(*((company_id, ANA) for company_id in (A, B, C, D))),
        ),
        "src dst n_tenders src_wins n_switches switch_rate",
        [(A, B, 3, 2, 1, 0.5)],
    ),
    "linked_bidders": Example(
        warehouse(
            **SUPPLIER_CHAIN_TABLES,
            bids=make_tenders([A, B, C], ["nobody", C, D], [A, C, E]),
        ),
        "tender_id n_bidders n_linked_pairs n_linked_bidders linked_winner all_linked",
        [("t0", 3, 2, 3, True, True), ("t1", 3, 1, 2, False, False)],
    ),
    "common_owner_bidders": Example(
        warehouse(
            bids=make_tenders([A, A2, B, D], [A, A2], [D, A, C]),
            partners=make_partners((A, ANA), (B, C), (C, ANA), (D, BOB)),
        ),
        "tender_id owner_id n_companies n_owned_bidders max_depth owner_won n_bidders",
        [("t0", ANA, 2, 3, 2, True, 4), ("t2", ANA, 2, 2, 1, False, 3)],
    ),
    "cover_bidders": Example(
        {
            "bids": make_tenders(
                [A, B, C, D], [A, B, C, D], [A, B, C], [C, A], [E, A, B], [B]
            )
        },
        "winner_id cover_id n_shared n_won cover_tenders overlap",
        [(A, B, 4, 3, 5, 0.8)],
    ),
    "cobidding_cores": Example(
        {"bids": make_tenders(*[[A, B, C, D], [E, A, B], [E, A2]] * 2, [E, C])},
        "supplier_id n_companions core_companions",
        [(A, 4, 3), (B, 4, 3), (C, 3, 3), (D, 3, 3)],
    ),
    "collusion_audit_run": Example(
        warehouse(
            bids=[
                *make_tenders(
                    [A, B], [B, A], [A, B], *[[C, D]] * 3, [E, C, D], [E, A, B]
                ),
                *(
                    {
                        "tender_id": "t3",
                        "supplier_id": bidder,
                        "bid_value": value,
                        "won": True,
                    }
                    for bidder, value in [(C, 4), (E, 3), (None, 9)]
                ),
            ],
            partners=make_partners((A, ANA), (B, ANA)),
        ),
        "tender_id linked common_owner rotation cover awarded_value",
        [
            *((tender, True, True, True, False, 10) for tender in ("t0", "t1", "t2")),
            ("t3", False, False, False, True, 7),
            *((tender, False, False, False, True, 10) for tender in ("t4", "t5")),
            ("t7", True, True, False, False, 10),
        ],
    ),
    "detector_scorecard": Example(
        warehouse(
            *SAMPLE_CONTRACTS,
            **SUPPLIER_CHAIN_TABLES,
            bids=make_tenders(*[[E, "nobody"]] * 3),
            outcomes=[
                {"audit_id": n, "supplier_id": supplier, "outcome": outcome}
                for n, (supplier, outcome) in enumerate(
                    [
                        (A, "cleared"),
                        (A, "confirmed"),
                        (A, "inconclusive"),
                        (B, "cleared"),
                        (D, "confirmed"),
                        ("nobody", "confirmed"),
                    ]
                )
            ],
        ),
        "detector n_flagged n_confirmed n_cleared hit_rate recall",
        [
            ("same_address", 2, 1, 1, 0.5, 0.5),
            *(
                (link_type, 2, 1, 0, 1, 0.5)
                for link_type in ("near_address", "corporate_group", "hand_entered")
            ),
            ("shared_partner", 4, 1, 1, 0.5, 0.5),
            *(
                (detector, 1, 1, 0, 1, 0.5)
                for detector in ("repeat_contract_pairs", "split_purchase_pairs")
            ),
            ("bid_rotation", 0, 0, 0, None, 0),
            ("cover_bidders", 1, 0, 0, None, 0),
        ],
    ),
    "supply_concentration": Example(
        warehouse(*SAMPLE_CONTRACTS),
        "agency_id supplier_id n_contracts agency_total share",
        [
            ("X", A, 2, 100, 0.3),
            ("X", A2, 1, 100, 0.2),
            ("X", B, 1, 100, 0.5),
            ("Y", A, 1, 0, None),
            ("Y", C, 1, 0, None),
        ],
    ),
    "agency_concentration": Example(
        warehouse(
            *SAMPLE_CONTRACTS,
            *(
                contract(f"{supplier}", "X", supplier, 1, day(-1))
                for supplier in (C, B)
            ),
            contract("7", "Y", B, 1, "2024-12-31"),
        ),
        "agency_id signed_year hhi top_supplier_id previous_hhi",
        [
            ("X", 2025, 0.5, B, None),
            ("X", 2026, approx(0.38), B, 0.5),
            ("Y", 2024, 1, B, None),
            ("Y", 2026, 1, A, None),
        ],
    ),
    "group_concentration": Example(
        warehouse(*SAMPLE_CONTRACTS),
        "agency_id root n_suppliers n_contracts group_share largest_share",
        [("X", A[:8], 2, 3, 0.5, 0.3)],
    ),
    "owner_concentration": Example(
        warehouse(
            *SAMPLE_CONTRACTS,
            contract("7", "X", D, 100, None),
            partners=make_partners((A, ANA), (B, E), (E, ANA), (A, BOB)),
        ),
        "agency_id owner_id n_companies n_suppliers n_contracts total_value share",
        [("X", ANA, 2, 3, 4, 100, 0.5)],
    ),
    "cluster_common_agency": Example(
        warehouse(
            *SAMPLE_CONTRACTS,
            registry=make_same_street_establishments({A: "1", D: "1", C: "2"}),
            manual_links=make_manual_edges((D, B)),
        ),
        "cluster_id agency_id n_suppliers n_contracts total_value share",
        [(A, "X", 2, 3, 80, 0.8)],
    ),
    "method_spend_rollup": Example(
        warehouse(
            *(
                contract(str(n), "X", A, value, None, method_id=1 + n % 2)
                for n, value in enumerate([None, 8999, 9000, 10_000, 11_000])
            )
        ),
        "level agency_id method_id n_contracts n_suppliers n_under n_just_under n_just_over",
        [
            *(
                (level, agency, 1, 3, 1, 2, 1, 0)
                for level, agency in [("agency_method", "X"), ("method", None)]
            ),
            *(
                (level, agency, 2, 2, 1, 1, 0, 1)
                for level, agency in [("agency_method", "X"), ("method", None)]
            ),
            *(
                (level, agency, None, 5, 1, 3, 1, 1)
                for level, agency in [("agency", "X"), ("all", None)]
            ),
        ],
    ),
    "supplier_clusters": Example(
        warehouse(**SUPPLIER_CHAIN_TABLES),
        "supplier_id cluster_id cluster_size",
        [*((member, A, 6) for member in (A, A2, B, C, D, E)), (ANA, ANA, 1)],
    ),
    "distance_to_flagged": Example(
        warehouse(
            *(
                contract(f"{n}{supplier}", "X", supplier, value, day(30 * n))
                for supplier, value in [(A, 5001), (E, 5001), (C, 5000)]
                for n in (0, 1)
            ),
            **SUPPLIER_CHAIN_TABLES,
        ),
        "supplier_id hops nearest_flagged",
        [(A, 0, A), (A2, 1, A), (B, 1, A), (C, 2, A), (D, 1, E), (E, 0, E)],
    ),
    # The only agency's score starts at 1/3 and updates as x -> 0.05 + 0.85 (1 - x) on each iteration.
    # Its previous score is distributed to the two suppliers in a 2:1 ratio.
    "network_centrality": Example(
        warehouse(*SAMPLE_CONTRACTS[:3]),
        "node_key n_contracts score",
        [
            ("X", 3, approx(0.480550, abs=1e-6)),
            (A, 2, approx(0.329633, abs=1e-6)),
            (A2, 1, approx(0.189817, abs=1e-6)),
        ],
    ),
    "stream_split_alerts": Example(
        warehouse(
            contract("5", "X", A, 1, day(0)),
            feed=make_feed_rows(
                *(
                    contract(contract_id, "X", A, 1, signed_on)
                    for contract_id, signed_on in zip(
                        "15234",
                        [
                            "2026-01-31",
                            "2026-01-02",
                            "2026-02-01",
                            "2026-1-5",
                            "2026-03-04",
                        ],
                    )
                )
            ),
        ),
        "contract_id_1 contract_id_2 gap_days raised_by",
        [("1", "5", 30, 1), ("1", "2", 1, 3)],
    ),
    "stream_multi_agency_alerts": Example(
        warehouse(
            *SAMPLE_CONTRACTS,
            feed=make_feed_rows(
                *(
                    contract(f"n{n}", *parties, 1, None)
                    for n, parties in enumerate(
                        [("Z", A), ("X", B), ("Z", B), ("Y", B), ("Y", D), ("X", D)]
                    )
                )
            ),
        ),
        "supplier_id first_agency_id second_agency_id contract_id raised_by",
        [(B, "X", "Z", "n2", 3), (D, "Y", "X", "n5", 6)],
    ),
    "stream_common_agency_alerts": Example(
        warehouse(
            *SAMPLE_CONTRACTS,
            **SUPPLIER_CHAIN_TABLES,
            feed=make_feed_rows(
                *(
                    contract(f"n{n}", *parties, 1, None)
                    for n, parties in enumerate(
                        [("X", B), ("Y", B), ("Y", B), ("Z", E), ("Y", D), ("Z", D)]
                    )
                )
            ),
        ),
        "src dst agency_id raised_by",
        [(A, B, "Y", 2), (D, E, "Z", 6)],
    ),
    "stream_address_links": Example(
        {
            "suppliers": ids(A, A_DOTTED, B, C, D),
            "responses": make_api_responses(
                (B, 200, make_response_body()),
                (C, None, make_response_body()),
                (D, 200, make_response_body("a")),
                (C, 200, make_response_body()),
                (A, 200, make_response_body()),
            ),
        },
        "src dst raised_by",
        [(A_DOTTED, A, 5), (A_DOTTED, B, 5), (A, B, 5)],
    ),
    "stream_finding_changes": Example(
        warehouse(
            *SAMPLE_CONTRACTS[:2],
            feed=make_feed_rows(
                *(
                    contract(
                        "3", "X", A, 1, "2026-01-31", received_at=make_timestamp(minute)
                    )
                    for minute in (1, 2, 3)
                ),
                contract("4", "X", A, 1, "2026-01-02", received_at=make_timestamp(5)),
            ),
            delete_requests=[
                {
                    "delete_id": 10 + minute,
                    "requested_at": make_timestamp(minute),
                    "label": label,
                    "node_key": key,
                }
                for minute, label, key in [
                    (0, "contract", "1"),
                    (2, "contract", "3"),
                    (4, "supplier", A),
                    (6, "agency", "X"),
                ]
            ],
        ),
        "change event_id contract_id_1 contract_id_2",
        [
            ("withdrawn", 10, "1", "2"),
            ("raised", 1, "2", "3"),
            ("withdrawn", 12, "2", "3"),
            ("raised", 3, "2", "3"),
            ("withdrawn", 14, "2", "3"),
        ],
    ),
}
