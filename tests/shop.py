"""A small e-commerce test dataset. All data is synthetic, including the malformed records."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.sources import tables

INPUT_TABLES = [
    tables.PRODUCT_LINES,
    tables.RATING_LINES,
    tables.PRODUCTS,
    tables.RATINGS,
    tables.RATING_EVENTS,
    tables.RATING_MESSAGES,
    tables.HISTORY_LISTS,
    tables.SIMILARITY_LISTS,
    tables.SERVED_LISTS,
    tables.PRODUCT_FACTORS,
    tables.USER_FACTORS,
]

NAN, INF = math.nan, math.inf
JULY_START_TS = 1_719_792_000
USER_IDS = [*range(1, 40), -7, 2**40, 2**63 - 1]
PRODUCT_IDS = [*range(1, 50), -3, 0, 2**35, -(2**63)]
ROBOT, BEST_SELLER = USER_IDS[0], PRODUCT_IDS[0]

# Raw fields of rating records that are deliberately malformed, or valid but unusually formatted.
EDGE_CASE_RATING_FIELDS = [
    [""],
    [" \t "],
    ["1", "2", "3"],
    ["user", "product", "score", "ts"],
    ["1", "", "3", "4"],
    ["1.0", "2", "3", "4"],
    ["1", "9223372036854775808", "3", "4"],
    ["１", "2", "3", "4"],
    ["1\x7f", "2", "3", "4"],
    [" 1", "2", "3", "4"],
    ['"1"', "2", "3", "4"],
    *(
        ["1", "2", score, "4"]
        for score in ["NaN", "4.5f", "4d", "1e999", "0x1p2", ".", "-inf", ""]
    ),
    ["1", "2", "3", "4e3"],
    ["1", "2", "3", ""],
    [" +007\t", "\x012 ", " 45e-1 ", "-1", "surplus", ""],
    ["2", "3", "4.", "253402300800"],
    ["2", "3", ".5", "000000000000000000000001719792000"],
]


def write(folder, rows_by_table):
    """Write each input table as one Parquet file, empty if absent from ``rows_by_table``."""
    for table in INPUT_TABLES:
        pq.write_table(
            build_arrow_table(table, rows_by_table.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def build_arrow_table(table, rows):
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def generate_edge_case_rows(seed=1):
    """Generate random rows with skewed user and product keys and many ties, plus edge cases."""
    rng = random.Random(seed)
    ratings = _generate_ratings(rng, 420, JULY_START_TS - 100 * 86_400, JULY_START_TS)
    ratings += ratings[:15] + [
        (5, 6, 4.0, JULY_START_TS),
        (5, 6, 2.0, JULY_START_TS),
        (60, 61, None, None),
    ]
    ratings += [
        (7, 8, score, JULY_START_TS - 9)
        for score in (None, None, NAN, NAN, INF, -INF, -1.0, 10.0)
    ]
    ratings += [
        (9, 10, 3.5, ts)
        for ts in (None, 0, -1, JULY_START_TS - 1, JULY_START_TS - 8 * 3_600, 2**62)
    ]
    ratings += [
        (9, 11, 3.0, ts) for ts in (-62_135_596_801, -62_135_596_800, 253_402_300_799)
    ]
    ratings += [(3, 70, 0.0, JULY_START_TS - 5), (4, 70, 0.0, JULY_START_TS - 5)]

    events = _generate_ratings(rng, 260, JULY_START_TS, JULY_START_TS + 30 * 3_600)
    events += [
        (2, rng.choice(PRODUCT_IDS), 4.0, JULY_START_TS + 1_800 * step)
        for step in range(30)
    ]
    events += [
        (3, rng.choice(PRODUCT_IDS), 2.0, JULY_START_TS - 1_801 * step)
        for step in range(25)
    ]
    events += [(80, 5, 5.0, JULY_START_TS)] + [
        (80, 900 + step, 4.0, JULY_START_TS + 1) for step in range(23)
    ]
    events += [
        (5, 6, 1.0, JULY_START_TS),
        (5, 6, 3.0, JULY_START_TS),
        (81, 901, 3.0, -5),
        (6, 7, NAN, JULY_START_TS + 10**6),
    ]
    events += events[:8]
    rng.shuffle(events)

    def to_delimited_lines(separator, rows):
        return [separator.join(map(str, row)) for row in rows + EDGE_CASE_RATING_FIELDS]

    incoming_ratings = _generate_ratings(
        rng, 60, JULY_START_TS - 40 * 86_400, JULY_START_TS
    )
    payloads = to_delimited_lines("|", events[:150]) + [None]
    return {
        tables.RATINGS: ratings,
        tables.RATING_EVENTS: [(3 * i, *event) for i, event in enumerate(events)],
        tables.RATING_LINES: list(
            enumerate(to_delimited_lines(",", incoming_ratings * 2 + ratings[:20]))
        ),
        tables.RATING_MESSAGES: [
            (i, None, text, i * 10**9) for i, text in enumerate(payloads)
        ],
        tables.HISTORY_LISTS: _generate_history_lists(rng),
        tables.SIMILARITY_LISTS: _generate_similarity_lists(rng),
        tables.SERVED_LISTS: _generate_served_lists(rng),
        tables.USER_FACTORS: _factors(rng, USER_IDS[:30] + [2**40, 500], spread=6),
        tables.PRODUCT_FACTORS: _factors(
            rng, PRODUCT_IDS[:20] + PRODUCT_IDS[25:] + [600], spread=2
        ),
        **_generate_catalogue(rng),
    }


def _generate_ratings(rng, count, start_ts, end_ts):
    return [
        (
            ROBOT if rng.random() < 0.3 else rng.choice(USER_IDS),
            BEST_SELLER if rng.random() < 0.3 else rng.choice(PRODUCT_IDS),
            rng.randint(1, 10) / 2,
            rng.randrange(start_ts, end_ts, 600),
        )
        for _ in range(count)
    ]


def _generate_catalogue(rng):
    labels = ["Tea", "tea ", "Kettle", "ÉTÉ", "été", "茶", "\tsale", " sale", "", "a"]

    def generate_product(product_id):
        categories, tags = ("|".join(rng.choices(labels, k=k)) for k in (2, 5))
        return product_id, f"Item {rng.randint(1, 9)}", "item.jpg", categories, tags

    def format_line(product_id, name, image_url, categories, tags):
        return f"{product_id}^{name}^1,2^CODE^{image_url}^{categories}^{tags}"

    products = [
        generate_product(product_id)
        for product_id in PRODUCT_IDS[:44] + PRODUCT_IDS[-3:] + [4, 5, 700]
    ]
    base_product = (701, "Plain", "", "x", "y")
    products += [
        base_product,
        base_product,
        (702, None, None, None, None),
        (703, "", "", "", None),
    ]
    products += [
        (2, "～", "", "|", "||"),
        (2, "😀", "", "", ""),
        (704, *base_product[1:]),
        generate_product(704),
    ]
    lines = [
        format_line(*generate_product(product_id)) for product_id in (1, 4, 4, 800, 800)
    ]
    lines += [
        format_line(*base_product),
        format_line(704, *base_product[1:]),
        "703^^^^^^",
        ' 801\t^ "Odd, name ^^^^^t^surplus',
    ]
    lines += ["", "  ", "802^too^short", "x^^^^^^", "^^^^^^"]
    return {tables.PRODUCTS: products, tables.PRODUCT_LINES: list(enumerate(lines))}


def _generate_history_lists(rng):
    def generate_entries(count):
        return [
            f"{rng.choice(PRODUCT_IDS)}:{rng.randint(1, 10) / 2}" for _ in range(count)
        ]

    lists = [
        (f"userId:{user}", generate_entries(rng.randint(1, 30)))
        for user in USER_IDS[3:]
    ]
    lists += [
        (
            "userId:1",
            [None, "", "5", "x:1", "5:NaN", " 6 : 4.5 :x", *generate_entries(20)],
        )
    ]
    invalid_keys = [
        "userId:02",
        "userId:+2",
        "userId: 2",
        "userid:2",
        "cart:2",
        "userId:",
        "userId:-0",
    ]
    return (
        lists
        + [("userId:2", [])]
        + [(key, generate_entries(3)) for key in invalid_keys]
    )


def _generate_similarity_lists(rng):
    def generate_recs():
        scores = [rng.randint(-8, 22) / 32 for _ in range(30)] + [NAN, INF, None, 0.75]
        recs = [
            (rng.choice(PRODUCT_IDS), rng.choice(scores))
            for _ in range(rng.randint(20, 70))
        ]
        return recs + [None, (None, 0.9)]

    lists = [
        (product, generate_recs()) for product in PRODUCT_IDS[:42] + PRODUCT_IDS[-2:]
    ]
    return lists + [
        (43, None),
        (44, []),
        (45, [(5, 0.4), (6, 0.6), (45, 1.0), (7, NAN)]),
    ]


def _generate_served_lists(rng):
    def generate_recs():
        return [
            (rng.choice(PRODUCT_IDS + [999]), 5 - i / 4)
            for i in range(rng.randint(0, 20))
        ]

    lists = [(user, generate_recs()) for user in USER_IDS[:32] + USER_IDS[:6]]
    lists += [
        (8, None),
        (9, []),
        (10, [None, (None, 1.0), (5, None), (5, 2.0)]),
        (90, generate_recs()),
    ]
    return [(i, *served) for i, served in enumerate(lists)]


def _factors(rng, ids, spread):
    def generate_vector(length):
        return [rng.randint(-spread, spread + 1) / 4 for _ in range(length)]

    duplicate = generate_vector(16)
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        generate_vector(5),
        generate_vector(18),
        [0.0] * 5 + generate_vector(11),
        duplicate,
        duplicate,
    ]
    edge_cases += [[2 * x for x in duplicate], [NAN, 1.0], [1.0, None], [INF] * 16]
    return list(
        zip(ids, [generate_vector(16) for _ in ids[len(edge_cases) :]] + edge_cases)
    )
