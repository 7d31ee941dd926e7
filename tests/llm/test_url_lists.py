"""Tests that captures are matched against the URL rules in effect at fetch time. All hosts are fictitious."""

import random
from collections import Counter
from datetime import datetime, timedelta

from starmart.llm.url_lists import ACTIONS, apply_url_rules, build_validity_intervals
from tests.llm.support import with_conflicting_columns
from tests.support import bag, get_physical_plan, recorded_write_plans

ENTRY_SCHEMA = (
    "pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz"
)
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(offset: int | None) -> datetime | None:
    return None if offset is None else datetime(2022, 1, 1) + timedelta(days=offset)


def create_entries_df(spark, rows):
    entries = [
        (pattern, action, day(listed_day), day(expiry_day))
        for pattern, action, listed_day, expiry_day in rows
    ]
    return spark.createDataFrame(entries, ENTRY_SCHEMA)


def test_builds_disjoint_validity_intervals(spark):
    rows = [
        *[("HTTP://A.test./", "block", 1, None)] * 2,
        ("a.test", "remove", 5, None),
        ("a.test", "allow", 8, 20),
        ("a.test", "block", 8, 10),
        ("a.test", "allow", 30, None),
        ("b.test", "block", 4, 4),
        *[
            (None, "block", 1, None),
            ("", "block", 1, None),
            ("c.test", None, 1, None),
            ("c.test", "block", None, None),
        ],
    ]
    assert build_validity_intervals(create_entries_df(spark, rows)).sort(
        "valid_from"
    ).collect() == [
        ("a.test", True, day(1), day(5)),
        ("a.test", True, day(8), day(10)),
        ("a.test", False, day(30), None),
    ]


def test_matches_url_variants_without_python_udfs(spark):
    entries_df = create_entries_df(
        spark,
        [
            ("a.test", "block", 1, 9),
            ("a.test/ok", "allow", 1, None),
            ("[::1]", "block", 1, 9),
        ],
    )
    blocked = [
        "https://user:x@WWW.A.test:8080/?q=/ok#/ok",
        " a.test/okay ",
        "//a.test.",
        "http://[::1]:80/",
    ]
    blocked.append("http://" + "x." * 5_000 + "a.test" + "/y" * 5_000)
    allowed = [
        "http://a.test//ok/page",
        "nota.test",
        "http://a.test@b.test",
        "http://b.test/a.test",
        "",
        "?",
        None,
    ]
    rows = [(url, day(1)) for url in blocked + allowed] + [
        ("a.test", None),
        ("a.test", day(9)),
        ("a.test", day(0)),
    ]
    captures_df = with_conflicting_columns(
        spark.createDataFrame(rows * 2, CAPTURE_SCHEMA)
    ).selectExpr("*", "1 AS blocked")
    with recorded_write_plans() as plans:
        result_df = apply_url_rules(captures_df, entries_df)
    assert bag(result_df, "url", "blocked", "pattern") == Counter(
        (url, url in blocked, "extra") for url, _ in rows * 2
    )
    assert not any(
        keyword in plan
        for plan in [*plans, get_physical_plan(result_df)]
        for keyword in ("Python", "Arrow", "NestedLoop")
    )


def test_skewed_domain_with_long_rule_history_matches_brute_force(spark, as_if_large):
    rng = random.Random(8)
    patterns_by_url = {
        "http://w.a.test/x/y": ["w.a.test/x/y", "w.a.test", "a.test/x", "a.test"],
        "http://a.test/x": ["a.test/x", "a.test"],
        "http://a.test/z": ["a.test"],
    }
    patterns = patterns_by_url["http://w.a.test/x/y"] + ["a.test"] * 8
    listed_days = rng.choices(range(400), k=600)
    entries = [
        (
            rng.choice(patterns),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + 3]),
        )
        for start in listed_days
    ]
    captures = [
        (f"{rng.choice(list(patterns_by_url))}?{index}", rng.randrange(410))
        for index in range(2_000)
    ]

    def evaluate_rules(url: str, fetch_day: int) -> tuple:
        for pattern in patterns_by_url[url.partition("?")[0]]:
            history = [
                (start, ACTIONS.index(action), end or 999)
                for entry_pattern, action, start, end in entries
                if entry_pattern == pattern
            ]
            _, priority, end = max(
                (entry for entry in history if entry[0] <= fetch_day), default=(0, 0, 0)
            )
            if priority and fetch_day < end:
                return ACTIONS[priority] == "block", pattern
        return False, None

    captures_df = spark.createDataFrame(
        [(url, day(fetch_day)) for url, fetch_day in captures], CAPTURE_SCHEMA
    )
    result_df = apply_url_rules(captures_df, create_entries_df(spark, entries))
    assert bag(result_df, "url", "blocked", "matched_pattern") == Counter(
        (url, *evaluate_rules(url, fetch_day)) for url, fetch_day in captures
    )


def test_handles_empty_rules_and_empty_captures(spark):
    captures_df = spark.createDataFrame([("a.test", day(1))], CAPTURE_SCHEMA)
    assert apply_url_rules(captures_df, create_entries_df(spark, [])).collect() == [
        ("a.test", day(1), False, None, None, None)
    ]
    assert (
        apply_url_rules(
            captures_df.limit(0),
            create_entries_df(spark, [("a.test", "block", 1, None)]),
        ).collect()
        == []
    )
