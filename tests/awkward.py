"""A small synthetic test dataset with a high proportion of edge cases.

Values are sampled from short lists, so ties, boundary dates, nulls, malformed strings and invalid keys often
occur together.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from tallyhouse.sources import exports

BOUNDARY_DATES = "2026-08-31 2026-08-30 2026-09-01 2026-08-01 2026-07-31 2026-08-07 2026-08-08 2026-06-02 2026-06-01".split()
MONTH_ENDS = "2025-01-31 2025-02-28 2025-04-30 2025-09-01 2026-05-03 2026-05-02 2026-04-03".split()
MALFORMED_DATES = [
    None,
    "",
    "soon",
    "2025-02-30",
    "0000-01-01",
    "2025-1-5",
    " 2025-01-05",
    "31/02/2025",
    "15/03/2025",
]
AMOUNTS = [
    "10",
    "10.00",
    "20.5",
    "100",
    " 7.005 ",
    "1e2",
    ".5",
    "5.",
    "-10",
    "0",
    "+3",
    None,
    "n/a",
    "1,5",
    "1e17",
]
QUANTITIES = [
    "1",
    "1",
    "2",
    "2",
    "3",
    " 4 ",
    "+5",
    "-1",
    "0",
    None,
    "1.0",
    "3 pcs",
    "99999999999",
]
FLAGS = ["Y", "Y", "N", "y", "n", None]
NAMES = [
    "  ÉCLAT   d'or ",
    "acme\N{NO-BREAK SPACE}goods LTD",
    'the "quoted", shop',
    "back\\slash",
    " ",
    None,
]


def build_edge_case_tables() -> dict:
    rng = random.Random(7)
    choice = rng.choice

    def random_date() -> str | None:
        regular_dates = [str(date(2024, 12, 1) + timedelta(days=rng.randrange(640)))]
        return choice(
            choice([regular_dates] * 7 + [BOUNDARY_DATES, MONTH_ENDS, MALFORMED_DATES])
        )

    def random_key(ids: list[str]) -> str | None:
        """Sample a skewed foreign key: about a quarter are the first ID, and a few are null or orphaned."""
        return choice([ids[0]] * 5 + [None, "404404"] + rng.choices(ids, k=13))

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10)

    def build_rows(source, ids, **generators) -> list[dict]:
        key_column = source.schema.split()[0].strip("`")
        return [
            {key_column: id_}
            | {
                name: gen() if callable(gen) else choice(gen)
                for name, gen in generators.items()
            }
            for id_ in ids
        ]

    def make_ids(count: int) -> list[str]:
        return [str(number) for number in range(1, count + 1)]

    def random_tax_id() -> str | None:
        number = rng.randrange(250)
        return choice(
            [
                f"{number}",
                f"{number:014d}",
                f" 00.000.000/0{number:03d} ",
                f"{number:015d}",
                "exempt",
                None,
            ]
        )

    def random_timestamp() -> datetime:
        return datetime(2026, 8, 30, rng.randrange(3), tzinfo=UTC)

    def random_body() -> str | None:
        request = {
            "customer_id": choice([7, "7", "-12", 2**40, 3, 4, 12.5, "x", None, 2**63]),
            "seller": choice(["Ana", "Bo", "Çé", "Ana", "", 17]),
            "status": choice(
                ["sold", "thinking", "no_answer", "not_interested", "Sold"]
            ),
            "queue_date": choice(["2026-08-31"] * 6 + ["2026-02-30"]),
            choice(["note", "device"]): choice(
                ["", "call back", "é" * 500, "é" * 501, None]
            ),
        }
        return choice(
            [json.dumps(request)] * 8
            + [json.dumps(request)[:-1], json.dumps([request]), None]
        )

    customer_ids = [*make_ids(90), "007", "x9", "5000000000"]
    skus = [f"SK-{number}" for number in range(30)]
    seller_ids = make_ids(8)
    order_ids = make_ids(500)
    foreign_keys = {
        "customer_id": lambda: random_key(customer_ids),
        "seller_id": lambda: random_key(seller_ids),
    }
    return {
        exports.CUSTOMERS: build_rows(
            exports.CUSTOMERS,
            customer_ids,
            tax_id=random_tax_id,
            legal_name=NAMES,
            segment=["Boutique", "Drugstore", "Spa ", None],
            city=["Alba", "alba", "Écija", None],
            state=["QA", None],
            registered_on=["2021-01-01", "01/01/2021", "2022-05-05", None, "soon"],
            active=FLAGS,
        ),
        exports.PRODUCTS: build_rows(
            exports.PRODUCTS,
            skus,
            description=NAMES,
            category=["Soap", "soap", "Mist", None],
            brand=["Zed", "Émile", "alto", None],
            scent_family=["Green", None],
            list_price=AMOUNTS,
            unit_cost=AMOUNTS,
            active=FLAGS,
            launched_on=random_date,
        ),
        exports.SELLERS: build_rows(
            exports.SELLERS,
            seller_ids,
            seller_name=["Ana", "Ana", "Bo", "O'Neil", None],
            hired_on=random_date,
            left_on=[None, None, None, "soon", "2030-01-01"],
            monthly_target=["0", "300", "70.07", None],
        ),
        exports.ORDERS: build_rows(
            exports.ORDERS,
            order_ids,
            **foreign_keys,
            ordered_on=random_date,
            channel=["Chat", "Portal", "Unassigned", None],
            status=["Delivered"] * 9 + ["Cancelled", "cancelled", None],
            total_value=AMOUNTS,
        ),
        exports.ORDER_ITEMS: build_rows(
            exports.ORDER_ITEMS,
            make_ids(1800),
            order_id=lambda: random_key(order_ids),
            sku=lambda: random_key(skus),
            quantity=QUANTITIES,
            unit_price=AMOUNTS,
            discount_pct=["0", "2.505", "5%", "1000"],
            gross_value=AMOUNTS,
        ),
        exports.PAYMENTS: add_duplicates(
            build_rows(
                exports.PAYMENTS,
                make_ids(300),
                order_id=lambda: random_key(order_ids),
                instalments=QUANTITIES,
                amount=AMOUNTS,
                fee_pct=AMOUNTS,
                net_amount=AMOUNTS,
                due_on=random_date,
                paid_on=random_date,
                payment_status=["Paid", "Paid late", "paid", "Open", None],
            )
        ),
        exports.STOCK: add_duplicates(
            build_rows(
                exports.STOCK,
                [choice(["2026-08-17", "2026-08-24", None, "soon"]) for _ in range(90)],
                sku=lambda: random_key(skus),
                balance=QUANTITIES,
                stockout_flag=FLAGS,
            )
        ),
        exports.ASSIGNMENTS: build_rows(
            exports.ASSIGNMENTS,
            make_ids(260),
            **foreign_keys,
            started_on=["2024-01-01", "2025-01-01", None],
            ended_on=[None, None, "soon", "2025-06-01"],
        ),
        exports.OPPORTUNITIES: build_rows(
            exports.OPPORTUNITIES,
            make_ids(80),
            **foreign_keys,
            opened_on=random_date,
            stage=["Lead", "Closed won", "Closed lost", "Won", None],
            probability_pct=QUANTITIES,
            estimated_value=AMOUNTS,
            closed_on=random_date,
            cycle_days=QUANTITIES,
        ),
        exports.VISITS: add_duplicates(
            build_rows(
                exports.VISITS,
                make_ids(250),
                **foreign_keys,
                visited_on=random_date,
                outcome=["Order placed", "No order", "order placed", None],
                duration_min=QUANTITIES,
            )
        ),
        exports.CALL_OUTCOMES: add_duplicates(
            build_rows(
                exports.CALL_OUTCOMES,
                [
                    choice([None, 7, 5000000000, *rng.sample(range(100), 7)])
                    for _ in range(200)
                ],
                seller=["Ana", None],
                status=[
                    "sold",
                    "thinking",
                    "not_interested",
                    "no_answer",
                    "Sold",
                    None,
                ],
                note=["", "a", "é\nb", None],
                recorded_at=lambda: choice(
                    [random_timestamp(), random_timestamp(), None]
                ),
            )
        ),
        exports.CALL_POSTS: add_duplicates(
            build_rows(
                exports.CALL_POSTS,
                range(150),
                received_at=random_timestamp,
                user_email=["a@example.test", None],
                body=random_body,
            )
        ),
    }
