"""Compare the sweep-based URL filter with a brute-force reference. All URLs are synthetic."""

import random

from bankstrata.llm.jobs import URL_RULES
from bankstrata.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from bankstrata.session import small_frame
from tests.llm import plain
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import assert_rows_equal

RULES_SCHEMA = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http:///es/",
    "http://org",
    "http://org/",
    "http://.org/",
    "http://example.org./es/",
    "HTTP://WWW.Example.ORG/es/1",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org?q=/es/",
    "http://example.org/en/10#/es/",
    "http://É.example.com/de/\n\U0010ffff",
    "a?b://x.com/fr/?u=http://y.com/de/",
    "http://" + "a." * 3_000 + "com/de/" + "x" * 50_000,
]


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(5)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("ab/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        *URL_RULES,
        *(
            (rng.choice([ALLOW, BLOCK]), *generate_host_and_path(4, 5))
            for _ in range(900)
        ),
    ]
    urls = EDGE_CASE_URLS + [
        "http://" + "".join(generate_host_and_path(5, 7)) for _ in range(1_200)
    ]
    urls += 600 * ["http://hot.example.org/es/"] + [
        f"http://{n}.com/de/" for n in range(400)
    ]
    pages_df = with_conflicting_columns(
        small_frame(spark, zip(urls), "url string"), "host", "verdict", "point"
    )
    result_rows = apply_url_rules(
        pages_df, small_frame(spark, rules, RULES_SCHEMA)
    ).collect()
    expected = {url: plain.get_url_verdict(url, rules) for url in set(urls)}
    actual = [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in result_rows
    ]
    assert_rows_equal(actual, [(url, *expected[url]) for url in urls])
    assert all(result_rows[0][name] == name for name in (*CONFLICTING_COLUMNS, "point"))


def test_creates_rules_df_from_list(spark):
    for rules in ([], [*URL_RULES, (BLOCK, "net", None)]):
        assert_rows_equal(
            create_rules_df(spark, rules).select("verdict", "host", "path"), rules
        )


def test_handles_incomplete_rules_and_empty_inputs(spark):
    pages_df = small_frame(spark, [("x://a.net",), ("x://b.net/",)], "url string")
    rows = [
        (ALLOW, "A.net", None),
        (None, "b.net", "/"),
        (ALLOW, None, "/"),
        ("maybe", "net", ""),
    ]
    rules_df = small_frame(spark, rows, RULES_SCHEMA)
    actual_df = apply_url_rules(pages_df, rules_df, default=BLOCK).select(
        "rule", "verdict"
    )
    assert_rows_equal(actual_df, [("a.net", ALLOW), (None, BLOCK)])
    assert_rows_equal(
        apply_url_rules(pages_df, rules_df.limit(0)).select("rule", "verdict"),
        2 * [(None, ALLOW)],
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
