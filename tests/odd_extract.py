"""Generate a small synthetic extract of edge-case rows.

Values are low-cardinality, so keys collide, totals tie and the hierarchy has cycles. The data is
skewed: one prescriber, one pack and one ZIP code each account for about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rxmart.sources import feeds

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_MEASURE_VALUES = {
    "int": [None, None, None, 0, 0, 1, 1, 2, 3, 7, -1, -2],
    "double": [
        None,
        None,
        0.0,
        0.1,
        0.2,
        0.3,
        0.00005,
        1.23455,
        -2.00015,
        19.99,
        4000.5,
    ],
}


def write_dataset(folder: Path, dataset: feeds.Dataset, rows: list[tuple]) -> None:
    """Write rows as one dataset of an extract, split across three Parquet part files."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in dataset.columns.items()}
    )
    dataset_dir = folder / f"{dataset.name}.parquet"
    dataset_dir.mkdir()
    for part in range(3):
        records = [dict(zip(schema.names, row)) for row in rows[part::3]]
        pq.write_table(
            pa.Table.from_pylist(records, schema), dataset_dir / f"{part}.parquet"
        )


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def untidy(self, text: str):
        """Return the text with random casing and padding, or occasionally a blank or null."""
        variants = [
            text,
            text,
            text.lower(),
            text.upper(),
            f" {text}",
            f"{text.lower()}  ",
        ]
        return self.choice(variants * 4 + [None, " ", "", f"{text}\t", f"{text} "])

    def text(self, *values: str):
        return self.untidy(self.choice(values))

    def skewed(self, cardinality: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(cardinality)

    def prescriber(self):
        return self.untidy(f"P{self.skewed(70)}")

    def pack(self):
        return self.choice([self.skewed(24)] * 20 + [None, 5_000_000_000])

    def geo_code(self, level: str):
        return (
            f"{level[0]}{self.randrange({'T': 14, 'D': 6, 'R': 3, 'N': 2}[level[0]])}"
        )

    def address(self) -> tuple:
        digits = str(2130 + self.skewed(12))
        return (
            self.untidy(f"{self.skewed(150)} Elm St"),
            self.pick(None, None, None, 'c/o "Mill" \\ a|b'),
            self.text("île d'or", "OAK  falls", "Резель"),
            self.pick("ma", "MA", "MA", "ga", None),
            self.pick(
                digits,
                digits,
                f"0{digits}",
                f" 0{digits}-1234",
                f"{digits}1234",
                " ",
                None,
            ),
        )

    def figures(self, dtypes) -> tuple:
        if self.random() < 0.1:
            return (None,) * len(dtypes)
        outliers = [2_000_000_000] if self.random() < 0.05 else []
        return tuple(self.choice(_MEASURE_VALUES[dtype] + outliers) for dtype in dtypes)

    def times(self) -> tuple:
        """Return an effective timestamp, often at a month boundary, and an arrival timestamp."""
        month_start = datetime(2023, self.randint(1, 12), 1, tzinfo=timezone.utc)
        effective_at = month_start + timedelta(
            microseconds=self.pick(0, 0, 1, -1), days=self.pick(0, 0, 9, 40)
        )
        return effective_at, effective_at + timedelta(
            hours=self.pick(0, 24, 24, 3000), seconds=self.pick(0, 1)
        )

    def rows(self, count: int, make_row) -> list[tuple]:
        """Build one row per index, add 10% exact duplicates and shuffle the result."""
        rows = [make_row(index) for index in range(count)]
        rows += self.choices(rows, k=count // 10)
        return self.sample(rows, len(rows))


def generate_edge_case_rows(seed: int) -> list[tuple[feeds.Dataset, list[tuple]]]:
    """Generate edge-case rows for every dataset."""
    rng = _RandomDataGenerator(seed)

    def make_geo_node(_):
        level_pairs = [("TERR", "DIST")] * 5 + [("DIST", "REGN")] * 2
        level, parent_level = rng.pick(
            *level_pairs, ("REGN", "NATION"), ("NATION", "DIST")
        )
        parent = rng.pick(
            *[rng.untidy(rng.geo_code(parent_level))] * 8, "-", " - ", rng.geo_code("T")
        )
        raw_level = rng.pick(*[level] * 12, level.lower(), f" {level}", "AREA", None)
        return (
            rng.untidy(rng.geo_code(level)),
            raw_level,
            rng.text("North", "South"),
            parent,
        )

    def make_prescriber(_):
        last_name = rng.text("o'lee", "O'Lée", "o'le", "o'lees", "olee", "ray-jo jr")
        first_name = rng.text("ann", "ann  éva")
        specialty = rng.text("Heart", "Skin", "Lung")
        return (
            rng.prescriber(),
            first_name,
            last_name,
            rng.pick(None, "annie"),
            specialty,
        )

    def make_product(_):
        market = rng.untidy(f"M{rng.randrange(5)}")
        name = rng.text("Tab 5µg", "Gel")
        brand = rng.pick(9, 10, None), rng.text("Alpha", "Beta", "Élan", "Zed", "Ypsi")
        return (
            market,
            rng.pack(),
            name,
            "5MG",
            *brand,
            rng.text("Quillmere_Labs", "Rival", "Ox"),
        )

    def make_market(_):
        return rng.untidy(f"M{rng.randrange(4)}"), rng.text("Crème", "Oral")

    def make_zip_territory(_):
        zip_code = rng.pick(*[2130 + rng.skewed(10)] * 12, 0, 2130123, None)
        return zip_code, rng.untidy(rng.geo_code("TERR"))

    def make_sale(_):
        return (
            rng.prescriber(),
            rng.pack(),
            *rng.figures(feeds.MONTH_COLUMN_TYPES.values()),
        )

    def make_restatement(index):
        key = rng.prescriber(), rng.pack(), rng.pick(1, 1, 2, 7, 12, 12, 0, 13, None)
        return index, *key, *rng.figures(feeds.MEASURE_TYPES.values()), *rng.times()

    common_addresses = [rng.address() for _ in range(5)]

    def make_address_change(index):
        address = rng.pick(*common_addresses, rng.address())
        return index, rng.prescriber(), *address, rng.random() < 0.2, *rng.times()

    lines = [
        ("sales_1.txt", 1, "  "),
        ("sales_1.txt", 10, "psbr_id|prod_id"),
        (
            "sales_1.txt",
            9,
            " PSBR ID\t|prod  id||MONTH 12 TRX UNIT|month_13_trx_unit|city",
        ),
        ("address_1.txt", 1, "City| zip code |psbr_id|"),
        ("address_2.txt", 1, ""),
        ("salesman.txt", 1, "psbr_id"),
        ("sales_1.json", 1, "{}"),
    ]
    return [
        (feeds.GEOGRAPHY, rng.rows(40, make_geo_node)),
        (feeds.MARKETS, rng.rows(10, make_market)),
        (feeds.PRESCRIBERS, rng.rows(130, make_prescriber)),
        (feeds.ADDRESSES, rng.rows(170, lambda _: (rng.prescriber(), *rng.address()))),
        (feeds.ZIP_TERRITORIES, rng.rows(24, make_zip_territory)),
        (feeds.PRODUCTS, rng.rows(60, make_product)),
        (feeds.SALES, rng.rows(300, make_sale)),
        (feeds.RESTATEMENTS, rng.rows(250, make_restatement)),
        (feeds.ADDRESS_CHANGES, rng.rows(250, make_address_change)),
        (feeds.LANDED_LINES, lines),
    ]


def write_edge_case_extract(folder: Path, seed: int = 1) -> str:
    """Write the edge-case extract to a folder and return its path."""
    for dataset, rows in generate_edge_case_rows(seed):
        write_dataset(folder, dataset, rows)
    return str(folder)


def write_empty_extract(folder: Path) -> str:
    """Write an extract in which every dataset is empty and return its path."""
    for dataset in feeds.DATASETS:
        write_dataset(folder, dataset, [])
    return str(folder)
