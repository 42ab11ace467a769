"""Seven synthetic test feeds, small enough to calculate expected results by hand."""

from pathlib import Path

from rxmart.sources import feeds

_FILES = {
    "GeoHiery.txt": """geo_code|geo_level|geo_name|parent_id|Cost Center
n1|NATION|Country|-|001
r1|REGN|East|n1|
d1|DIST|Harbor|r1|
d2|DIST|Valley|r1|
t1|TERR|Harbor North|d1|
t2|TERR|Valley West|d2|
t3|TERR|Orphan|d9|
t4|terr|Lowercase|d1|
|TERR|No code|d1|
""",
    "MarketDefinition.txt": """MKT CD| MKT NM
m1|cardio
M1|Cardio
m2|
""",
    "Prescriber.txt": """prescriber_id|first_name|last_name|preffered_name|person_specialty
p1|ann|o'BRIEN|annie|card
P1|ANN|O'Brien|Annie|CARD
p2|mary-JO|lee||endo
p3|sam|ray||
""",
    "PrescriberAddress.txt": """person_code|address_1|address_2|city|state|zip_code
p1|1 Main St||boston|ma|02134
p2|2 Oak St|Suite 4|BOSTON|ma|02135
p3|3 Elm St||boston|ga|31626
p4|4 Pine St||boston|ma|02136
p5|5 Ash St||boston|ma|
""",
    "Zip_To_Terr.txt": """territory_id|zip_code
t1|02134
T1|02134
t1|02135
t2|02135
t3|31626
t4|02136
""",
    "ProductMaster.txt": """market_cd|prd_pack_id|product_name|strength|brand_id|brand_name|prod_mnf
m1|1|Alpha 10|10MG|1|alpha|mfr_a
m1|2|Beta 5|5MG|2|beta|mfr_b
m2|3|Gamma 1|1MG|3|gamma|mfr_a
""",
}

# (prescriber ID, pack ID, {month: (TRx units, volume, dollars)}); months without sales are omitted.
SALES = [
    ("p1", "1", {1: (10, 100, 50.25), 4: (20, 200, 100.50)}),
    ("p2", "002", {3: (10, 300, 200.00)}),
    ("p3", "3", {12: (5, 50, 25.00)}),
    ("p4", "9", {7: (7, 70, 35.00)}),
    ("p5", "1", {1: (8, 40, 49.25)}),
]


def sales_text(sales) -> str:
    """Return the contents of a pipe-delimited sales file with all 110 columns."""
    lines = [
        "|".join(["psbr_id", "prod_id", *map(str.upper, feeds.MONTH_COLUMN_TYPES)])
    ]
    for prescriber_id, pack_id, monthly_measures in sales:
        column_values = dict.fromkeys(feeds.MONTH_COLUMN_TYPES, "")
        for month, measures in monthly_measures.items():
            for quantity, value in zip(feeds.QUANTITY_TYPES, measures):
                column_values[f"month_{month}_trx_{quantity}"] = str(value)
        lines.append("|".join([prescriber_id, pack_id, *column_values.values()]))
    return "\n".join(lines) + "\n"


def write_landing_files(landing_dir: Path) -> str:
    """Write the seven feed files to the landing directory and return its path."""
    for name, text in {**_FILES, "Sales.txt": sales_text(SALES)}.items():
        (landing_dir / name).write_text(text, encoding="utf-8")
    return str(landing_dir)
