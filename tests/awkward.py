"""Generate a complete set of synthetic test tables dominated by edge cases.

Values are sampled from short lists so that ties, duplicates and boundary values often coincide. The data
is skewed: one order, one product and one SKU each account for about a third of their table.
"""

import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa

from starmart.operators.scd2 import OPEN_END
from starmart.sources import schemas

PRODUCT_IDS = [-5, 0, *range(1, 40), 2**40]
STATE_IDS = [-1, *range(1, 8)]
CODES = [
    None,
    None,
    None,
    "",
    "  ",
    "<NULL>",
    "SALE",
    "sale ",
    " Sale",
    "SALÉ",
    "a|b",
    "🚁" * 400,
    "tab\there",
]
TEXTS = [None, "", " ", "Plane", "plane", "Plane ", "a|b", "é", "é", '"🚁"']
AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0.00", "0.00", "-1.00", "0.01", "19.90", "19.90", "250.00", "1234567.89"],
    ),
]
EDGE_DATES = [
    None,
    date(1900, 1, 1),
    date(2000, 12, 31),
    date(2017, 12, 31),
    date(2018, 1, 1),
    date(2019, 1, 1),
    date(2019, 1, 2),
    date(2020, 2, 29),
    date(2022, 12, 31),
    date(2023, 1, 1),
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(hours=2.5),
    timedelta(seconds=86399),
]
EDGE_TIMESTAMPS = [
    datetime(2017, 6, 1),
    datetime(2018, 1, 1),
    datetime(2019, 1, 2),
    datetime(2019, 3, 10, 2, 30),
    datetime(2020, 1, 31, 23, 59, 59),
    datetime(2020, 1, 31, 23, 59, 59, 1),
    datetime(2020, 2, 29),
    datetime(2022, 11, 1),
    datetime(2022, 12, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 2, 1),
    datetime(2023, 2, 2),
]
# Deliberately malformed or borderline fields of an export line.
EXPORT_FIELDS = [
    *[
        "",
        " ",
        " 7 ",
        "-0",
        "+1",
        "1.",
        ".5",
        "1.234",
        "1e2",
        "٣",
        '"1"',
        "7\n",
        "0" * 30 + "1",
    ],
    *[
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "9" * 16 + ".99",
        "9" * 17,
    ],
    *[
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2022-02-29",
        "2022-2-01",
        "9999-12-31",
        "2022-01-01\n",
    ],
]


def compute_dimension_hash(*values) -> bytes:
    """Compute a dimension row's `hash_diff` without Spark."""
    return hashlib.md5(
        "".join(f"|{'' if value is None else value}" for value in values).encode(
            "utf-16-le"
        )
    ).digest()


def generate_edge_case_tables(seed: int = 0) -> dict:
    """Generate all query input tables, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    products = [
        {"product_id": product_id, **gen.attributes()}
        for product_id in gen.sample(PRODUCT_IDS, 34)
    ]
    states = [gen.state(state_id) for state_id in STATE_IDS]
    sales = gen.with_repeats(
        [gen.sale() | {"recorded_at": gen.moment()} for _ in range(1500)]
    )
    regions = [
        {"region_id": region_id, "region_name": name}
        for region_id, name in enumerate([None, "N", "N", "S"])
    ]
    lines = [
        {"line_id": i, "file_name": gen.choice("abc"), "line_text": gen.export_line()}
        for i in range(900)
    ]
    return {
        schemas.SALES: sales,
        schemas.PRODUCTS: products,
        schemas.STATES: states,
        schemas.REGIONS: regions,
        schemas.STORED_PRODUCTS: [
            gen.product_version(key, products)
            for key in gen.sample(range(-9, 900), 300)
        ],
        schemas.STORED_STATES: [
            gen.state_version(key, gen.choice(states)) for key in range(3, 60, 3)
        ],
        schemas.STORED_FLAGS: [gen.flags_row(key) for key in range(1, 120, 2)],
        schemas.PRODUCT_CHANGES: gen.feed(
            lambda: {"product_id": gen.product_id(), **gen.attributes()}
        ),
        schemas.ORDER_CHANGES: gen.feed(
            lambda: gen.sale() | {"product_id": gen.product_id()}
        ),
        schemas.SALES_EXPORT: lines,
        **gen.order_system(),
    }


class _EdgeCaseGenerator(random.Random):
    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def product_id(self) -> int:
        return 1 if self.random() < 1 / 3 else self.choice(PRODUCT_IDS)

    def day(self) -> date | None:
        base_date = self.choice([date(2019, 1, 1), date(2020, 2, 1), date(2022, 12, 1)])
        return (
            self.choice(EDGE_DATES)
            if self.random() < 0.3
            else base_date + timedelta(self.randint(-40, 40))
        )

    def moment(self) -> datetime:
        day = self.day()
        if day is None or self.random() < 0.5:
            return self.choice(EDGE_TIMESTAMPS)
        return datetime(day.year, day.month, day.day) + self.choice(TIMES_OF_DAY)

    def sale(self) -> dict:
        order_date = self.day()
        ship_date = (
            order_date + timedelta(self.randint(-2, 20))
            if order_date and self.random() < 0.7
            else self.day()
        )
        return {
            "order_number": self.choice(
                ["", f"o{self.randrange(90)}", f"O{self.randrange(90)} "]
            ),
            "order_date": order_date,
            "ship_date": ship_date,
            "product_id": (
                self.product_id() if self.random() < 0.9 else self.choice([None, 777])
            ),
            "customer_state_id": self.choice([None, 99, *STATE_IDS, *STATE_IDS]),
            "quantity": self.choice([None, 0, -3, 1, 1, 2, 5, 2**31 - 1]),
            "unit_price": self.choice(AMOUNTS),
            "discount_amount": self.choice(AMOUNTS),
            "promotion_code": self.choice(CODES),
        }

    def attributes(self) -> dict:
        """Generate product attributes, often one of two rows that hash equally (null vs. empty string)."""
        values = dict.fromkeys(schemas.PRODUCT_ATTRIBUTES) | {
            "demographic": self.choice([None, ""])
        }
        if self.random() < 0.6:
            values |= {
                "product_sku": self.choice(
                    [
                        None,
                        " ",
                        f"sku{self.randrange(150)}",
                        f" SKU{self.randrange(150)}",
                    ]
                ),
                "product_name": self.choice(TEXTS),
                "product_category": self.choice(TEXTS),
                "channels": self.choice([None, -1, 4]),
                "retail_price": self.choice(AMOUNTS),
            }
        return values

    def state(self, state_id: int) -> dict:
        values = {
            name: self.choice(TEXTS)
            for name in ("state_code", "state_name", "time_zone")
        }
        return {
            "state_id": state_id,
            **values,
            "region_id": {6: None, 7: 99}.get(state_id, state_id % 3),
        }

    def validity(self, *hash_inputs) -> dict:
        return {
            "start_date": self.moment(),
            "end_date": self.choice([OPEN_END, self.moment(), self.moment()]),
            "is_current": self.random() < 0.3,
            "hash_diff": (
                compute_dimension_hash(*hash_inputs)
                if self.random() < 0.9
                else bytes(16)
            ),
        }

    def product_version(self, key: int, products: list[dict]) -> dict:
        product_id = self.product_id()
        catalog_rows = [row for row in products if row["product_id"] == product_id]
        values = self.choice([*catalog_rows, self.attributes(), self.attributes()])
        hash_inputs = (values[name] for name in schemas.PRODUCT_ATTRIBUTES)
        return {
            "product_key": key,
            "product_id_nk": product_id,
            **values,
            **self.validity(*hash_inputs),
        }

    def state_version(self, key: int, state: dict) -> dict:
        values = state | {
            "region_id": state["region_id"] or 0,
            "region_name": self.choice([None, "N"]),
        }
        validity = self.validity(*(values[name] for name in schemas.STATE_ATTRIBUTES))
        return {
            "state_key": key,
            "state_id_nk": state["state_id"],
            **values,
            **validity,
        }

    def flags_row(self, key: int) -> dict:
        code = self.choice(CODES)
        has_discount = self.random() < 0.5
        is_promo = (code is not None) != (self.random() < 0.1)
        row = {
            "flags_key": key,
            "promotion_code": code,
            "has_discount": has_discount,
            "is_promo": is_promo,
        }
        return row | self.validity(
            "<NULL>" if code is None else code, int(has_discount), int(is_promo)
        )

    def feed(self, row_factory) -> list[dict]:
        changes = []
        for change_id in self.sample(range(-20, 2000), 500):
            change_type, row = self.choice("IUUUDDX"), row_factory()
            if change_type == "D":
                row = {name: row.get(name) for name in ("order_number", "product_id")}
            day = datetime(2023, 2, 1) + timedelta(
                self.choice([-3, -1, 0, 1, 2, 13, 14, 27, 28, 30])
            )
            changed_at = day + self.choice(TIMES_OF_DAY)
            changes.append(
                {
                    "change_id": change_id,
                    "changed_at": changed_at,
                    "change_type": change_type,
                    **row,
                }
            )
        return self.with_repeats(changes)

    def export_line(self) -> str:
        fields = [
            "X-1",
            "2022-01-31",
            "",
            "1",
            "2",
            "3",
            "19.9",
            "0",
            self.choice(["", ' "A" ']),
        ]
        for _ in range(self.randrange(3)):
            fields[self.randrange(9)] = self.choice(EXPORT_FIELDS)
        line = "\t".join(fields)
        return (
            line
            if self.random() < 0.9
            else self.choice(["", " ", " order_number \tx", line + "\t", line[4:]])
        )

    def order_system(self) -> dict[str, pa.Table]:
        numbers = [
            None,
            float("nan"),
            float("inf"),
            1e30,
            -0.0,
            0.005,
            0.015,
            -0.125,
            1.005,
            2.675,
            7.9,
            900.1,
        ]
        year_starts = [datetime(1995, 1, 1), datetime(2000, 1, 1)]
        times = [
            None,
            *year_starts,
            *(year_start - timedelta(hours=1) for year_start in year_starts),
        ]

        def make_column(name: str, pool, num_rows: int) -> pa.Array:
            values = pool if isinstance(pool, range) else self.choices(pool, k=num_rows)
            return pa.array(
                values,
                pa.int32() if name.endswith(("nationkey", "regionkey")) else None,
            )

        def make_table(num_rows: int, **pools) -> pa.Table:
            return pa.table(
                {
                    name: make_column(name, pool, num_rows)
                    for name, pool in pools.items()
                }
            )

        ids = [None, *range(44)]
        return {
            "lineitem": make_table(
                900,
                l_orderkey=ids[1:],
                l_partkey=ids,
                l_quantity=numbers,
                l_discount=numbers,
                l_shipdate=times,
            ),
            "orders": make_table(
                40,
                o_orderkey=range(40),
                o_custkey=ids,
                o_orderdate=times,
                o_orderpriority=[None, "2-HIGH", "2-high"],
            ),
            "customer": make_table(
                40, c_custkey=range(40), c_nationkey=[None, 0, 1, 2, 3, 9]
            ),
            "part": make_table(
                40,
                p_partkey=range(40),
                p_name=TEXTS,
                p_brand=TEXTS,
                p_type=TEXTS,
                p_retailprice=numbers,
            ),
            "nation": make_table(
                4, n_nationkey=range(4), n_name=["A", "B"], n_regionkey=[0, 1]
            ),
            "region": make_table(2, r_regionkey=range(2), r_name=["EAST", "WEST"]),
        }
