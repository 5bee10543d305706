"""A small synthetic dataset of edge cases that commonly break queries.

It covers a skewed client key with a third of the rows, a heavily duplicated sale, nulls in every column, ties, boundary
values, 64-bit IDs, fractional cents and seconds, unusual day partition values and every kind of malformed message.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from saleslake import schemas

TABLE_SCHEMAS = {
    "ventes_bronze": schemas.BRONZE_SCHEMA,
    "ventes_topic": schemas.MESSAGE_SCHEMA,
    "ventes_saisies": schemas.ENTERED_SALE_SCHEMA,
    "ref_clients": schemas.CLIENT_SCHEMA,
    "ref_produits": schemas.PRODUCT_SCHEMA,
    "ref_tarifs": schemas.PRICE_BAND_SCHEMA,
}
# The date range spans the start of daylight saving time in North America.
START_TIME = datetime(2025, 2, 1, tzinfo=UTC)
NUM_DAYS = 40
NAMES = [
    "Ana Roux",
    "ana  roux ",
    "ANA ROUX",
    "Zoé",
    "Zoé",
    'Quo"te\\',
    "名前",
    "\U0001f600",
    "～",
    " ",
    "",
]
COUNTRIES = ["Nord", "nord", " Nord", "Sud", "Île", "", None]
SEGMENTS = ["Pro", "PRO", "Loisir", "  ", None]
CATEGORIES = ["Jardin", "Cuisine", "cuisine", "", None]
AMOUNTS = [
    500.0,
    500.01,
    499.99,
    1200.0,
    1200.0,
    10.0,
    20.0,
    0.1,
    0.125,
    1.005,
    0.0,
    -35.5,
]
INVALID_TIMESTAMPS = [
    "01/02/2025",
    "2025-02-30 10:00:00",
    "2025-02-03 25:00:00",
    "",
    "a b+c",
    "{x}*?[y]",
    "50%2F",
    "été",
]
CLIENT_IDS = [*range(2, 40), -5, 2**53, 2**53 + 1]
PRODUCT_IDS = [*range(1, 9), 10, 2**40]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"null",
    b"[]",
    b'[{"vente_id": 1}]',
    b"plain text",
    b'{"vente_id": 4, "pa',
    b'{"pays": "\xff"}',
]
EDGE_CASE_MESSAGES = [
    b"{}",
    b'{"vente_id": 1} trailing',
    b'{"vente_id": 1}{"vente_id": 2}',
    b'\n {"extra": 1, "extra": "last", "\\u0065xtra": true, "": null, "a.b": [1], "o": {"k": 1, "k": 2}}\n',
    b'{"vente_id": 9223372036854775808, "quantite": 2147483648, "montant": 1e2, "big": 1e400, "t": "true"}',
]


def write_dataset(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all six input tables as Parquet; those missing from ``rows_by_table`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "ventes_bronze": _generate_bronze_rows(rng),
        "ventes_topic": _generate_messages(rng),
        "ventes_saisies": _generate_entered_sales(rng),
        "ref_clients": [
            {
                "id": id_,
                "nom": rng.choice(NAMES),
                "pays": rng.choice(COUNTRIES),
                "segment": rng.choice(SEGMENTS),
            }
            for id_ in [1, 999, *CLIENT_IDS[3:]]
        ],
        "ref_produits": [
            {"id": id_, "nom": f"Produit {id_}\n", "categorie": rng.choice(CATEGORIES)}
            for id_ in PRODUCT_IDS[1:]
        ],
        "ref_tarifs": [
            {"categorie": "Jardin", "prix_min": 10.0, "prix_max": 500.0},
            {"categorie": "Cuisine", "prix_min": 0.1, "prix_max": 100.0},
        ],
    }


def _generate_payload(rng: random.Random, at: datetime, **overrides) -> dict:
    return {
        "vente_id": rng.randrange(300),
        "client_id": 1 if rng.random() < 0.4 else rng.choice(CLIENT_IDS),
        "produit_id": rng.choice(PRODUCT_IDS),
        "timestamp": at.strftime(
            rng.choice(["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"])
        ),
        "quantite": rng.choice([1, 1, 2, 5, 6, 0, -1, 2**31 - 1]),
        "montant": rng.choice(AMOUNTS),
        "client_nom": rng.choice(NAMES),
        "produit_nom": rng.choice(["Produit 2\n", "produit  3\n", ""]),
        "categorie": rng.choice(CATEGORIES),
        "pays": rng.choice(COUNTRIES),
        "segment": rng.choice(SEGMENTS),
        **overrides,
    }


def _make_duplicate_payload() -> dict:
    return _generate_payload(
        random.Random(0), START_TIME + timedelta(days=NUM_DAYS - 1), pays=None
    )


def _make_bronze_row(payload: dict, at: datetime | None, ingested_at: datetime) -> dict:
    return {
        **payload,
        "timestamp_event": at,
        "date_ingestion": ingested_at,
        "jour": payload["timestamp"][:10] or None,
    }


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    def generate_sale(at: datetime, **overrides) -> dict:
        ingested_at = at.replace(second=0, microsecond=0) + timedelta(
            minutes=rng.choice([-2, 0, 1, 1, 1, 10, 11, 30, 9000])
        )
        return _make_bronze_row(
            _generate_payload(rng, at, **overrides),
            at,
            min(ingested_at, START_TIME + timedelta(days=NUM_DAYS, microseconds=5)),
        )

    rows = []
    for _ in range(260):
        day = START_TIME + timedelta(days=rng.randrange(NUM_DAYS))
        at = day + timedelta(
            hours=rng.choice([0, 9, 23]), minutes=rng.choice([0, 50, 59])
        )
        client = {
            key: value
            for key, value in _generate_payload(rng, at).items()
            if key.startswith(("client", "pays", "seg"))
        }
        for _ in range(rng.randrange(1, 7)):
            rows.append(
                generate_sale(
                    at,
                    **(
                        client
                        if rng.random() < 0.8
                        else {"client_id": client["client_id"]}
                    ),
                )
            )
            at += timedelta(
                seconds=rng.choice([0, 0, 1, 0.25, 59, 600, 601, 1800, 1801])
            )
    for row in rng.sample(rows, 250):
        row[rng.choice([name for name in row if name != "date_ingestion"])] = None

    noon = START_TIME + timedelta(days=20, hours=12)
    rows += [
        generate_sale(
            noon, client_id=100 + n, client_nom=f"Once {n % 13}", montant=AMOUNTS[n % 5]
        )
        for n in range(16)
    ]
    rows += [
        generate_sale(
            noon, client_id=300 - n // 2, client_nom=f"Link {(n + 1) // 2}", pays="Sud"
        )
        for n in range(24)
    ]
    rows += [
        generate_sale(noon, client_id=client_id, produit_id=product_id)
        for client_id in (2, 3)
        for product_id in range(5, 45)
    ]
    rows += [
        _make_bronze_row(_generate_payload(rng, noon, timestamp=text), None, noon)
        for text in INVALID_TIMESTAMPS
    ]
    rows += [
        _make_bronze_row(_generate_payload(rng, at), at, noon)
        for at in (datetime(2000, 1, 1, tzinfo=UTC),)
    ]
    rows += [
        _make_bronze_row(
            _make_duplicate_payload(),
            START_TIME + timedelta(days=NUM_DAYS - 1),
            START_TIME + timedelta(days=NUM_DAYS - 1),
        )
    ] * 300
    rows += [{"date_ingestion": noon}] * 3
    rng.shuffle(rows)
    return rows


def _generate_messages(rng: random.Random) -> list[dict]:
    values = [
        *MALFORMED_MESSAGES,
        *EDGE_CASE_MESSAGES,
        *[json.dumps(_make_duplicate_payload()).encode()] * 3,
    ]
    for _ in range(400):
        at = START_TIME + timedelta(
            days=NUM_DAYS + rng.randrange(-2, 6), minutes=rng.choice([0, 1, 10, 11, 59])
        )
        payload = _generate_payload(
            rng,
            at,
            **rng.choice(
                [{}, {"canal": "web", "frais_port": 4}, {"frais_port": "4.9"}]
            ),
        )
        if rng.random() < 0.3:
            corrupted_field = rng.choice(
                ["vente_id", "client_id", "quantite", "montant"]
            )
            payload[corrupted_field] = rng.choice([None, "3", 1.5, "NaN"])
        if rng.random() < 0.1:
            payload["timestamp"] = rng.choice(INVALID_TIMESTAMPS)
        if rng.random() < 0.1:
            del payload[rng.choice(list(payload))]
        for is_duplicate in rng.choice([[False], [False], [False, True]]):
            values.append(
                json.dumps(
                    payload, ensure_ascii=is_duplicate, sort_keys=is_duplicate
                ).encode()
            )
    rng.shuffle(values)
    offsets, rows = [16_300, 0, 2**40], []
    for value in values:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 20 + [2, 40_000])
        received_at = START_TIME + timedelta(
            days=NUM_DAYS, hours=rng.randrange(0, 144, 4)
        )
        rows.append(
            dict(
                msg_partition=partition,
                msg_offset=offsets[partition],
                msg_time=received_at,
                value=value,
            )
        )
    return rows


def _generate_entered_sales(rng: random.Random) -> list[dict]:
    sales = [
        {
            "client_id": rng.choice([1, 1, None, *CLIENT_IDS]),
            "produit_id": rng.choice([None, *PRODUCT_IDS]),
            "date_vente": datetime(
                2025, 3, 9, rng.randrange(12), 30, 59, 999_999, tzinfo=UTC
            ),
            "quantite": rng.choice([1, 3, 0, -2, None]),
            "prix_unitaire": rng.choice([*AMOUNTS, 1e22, None]),
        }
        for _ in range(120)
    ]
    return [
        {"vente_id": sale_id, **sale}
        for sale_id, sale in enumerate([*sales, *sales[:9], *sales[:2]])
    ]
