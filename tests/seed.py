"""Seed data: ten contracts with one instance of each audit pattern. All names and tax IDs are synthetic.

Alfa has a split purchase at the institute and supplies all three agencies. Alfa and Beta
share an address, and Beta has a manual link to Delta, so Alfa is two hops from Delta.
"""

from tests.building import contract, make_registry_row

INSTITUTE = "00000001000101"
MINISTRY = "00000002000102"
TOWN_HALL = "00000003000103"
ALFA = "11111111000111"
BETA = "22222222000122"
GAMA = "33333333000133"
DELTA = "44444444000144"
PERSON = "55555555555"
AUCTION, WAIVER = 1, 2
SHARED_ADDRESS = "Rua A, 100 - Centro, Vila/XX"

THIRD_SPLIT_CONTRACT = contract("C11", INSTITUTE, ALFA, 9600, "2026-03-25")

TABLES = {
    "agency_units": [
        {"agency_id": INSTITUTE, "agency": "Institute"},
        {"agency_id": MINISTRY, "agency": "Ministry"},
        {"agency_id": TOWN_HALL, "agency": "Town Hall"},
    ],
    "suppliers": [
        {"supplier_id": ALFA, "supplier": "Alfa", "legal_name": "Alfa Ltda"},
        {"supplier_id": BETA, "supplier": "Beta"},
        {"supplier_id": GAMA, "supplier": "Gama"},
        {"supplier_id": DELTA, "supplier": "Delta"},
        {"supplier_id": PERSON, "supplier": "Person"},
    ],
    "methods": [
        {"method_id": AUCTION, "method": "Auction"},
        {"method_id": WAIVER, "method": "Waiver"},
    ],
    "registry": [
        make_registry_row(ALFA, "A", "100"),
        make_registry_row(BETA, "A", "100"),
        make_registry_row(GAMA, "B", "500"),
        make_registry_row(DELTA, "A", "102"),
    ],
    "manual_links": [{"src": DELTA, "dst": BETA}],
    "facts": [
        contract("C01", INSTITUTE, ALFA, 9800, "2026-03-05"),
        contract("C02", INSTITUTE, ALFA, 9700, "2026-03-18"),
        contract("C03", MINISTRY, ALFA, 150000, "2026-02-10", method_id=AUCTION),
        contract("C04", TOWN_HALL, ALFA, 220000, "2026-01-20", method_id=AUCTION),
        contract("C05", INSTITUTE, BETA, 9900, "2026-03-07"),
        contract("C06", MINISTRY, GAMA, 980000, "2026-01-15", method_id=AUCTION),
        contract("C07", TOWN_HALL, GAMA, 75000, "2026-02-25", method_id=AUCTION),
        contract("C08", MINISTRY, DELTA, 8500, "2026-03-02"),
        contract("C09", TOWN_HALL, PERSON, 4200, "2026-03-10"),
        contract("C10", INSTITUTE, DELTA, 130000, "2026-02-01", method_id=AUCTION),
    ],
}
