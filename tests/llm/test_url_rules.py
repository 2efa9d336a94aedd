"""Test the glob automaton against regular expressions, and URL rules against hand-written cases."""

from __future__ import annotations

import random
import re

import duckdb
import pytest

from lookthrough.llm.queries import PAGE_VERDICTS_SQL, SITE_RULES, page_verdicts
from lookthrough.llm.url_rules import GlobAutomaton, Rule, apply_url_rules
from tests.compare import assert_same_rows
from tests.llm.corpora import collect_by_id, add_conflicting_columns


def collect_url_verdicts(spark, urls, rules, *columns, **options) -> list:
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return collect_by_id(
        apply_url_rules(add_conflicting_columns(pages), rules, **options), *columns
    )


def glob_to_regex(glob: str) -> re.Pattern:
    host, slash, path = map(re.escape, glob.partition("/"))
    host = host.replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
    return re.compile(
        host + slash + path.replace(r"\*", ".*").replace(r"\?", "."), re.DOTALL
    )


@pytest.mark.parametrize("seed", range(5))
def test_glob_automaton_matches_regex_on_random_globs(seed):
    rng = random.Random(seed)
    globs = ["".join(rng.choices("aabbé./*?", k=rng.randint(4, 9))) for _ in range(150)]
    globs.insert(0, "a" * 70 + "*" + "b?" * 40)
    texts = [
        "".join(rng.choices("aabbé./c", k=rng.randint(0, 9))) for _ in range(1_500)
    ]
    texts.append("a" * 90 + "bc" * 40)
    automaton = GlobAutomaton(globs)
    regexes = [glob_to_regex(glob) for glob in globs]
    expected = [
        next((i for i, r in enumerate(regexes) if r.fullmatch(t)), -1) for t in texts
    ]
    assert automaton.words > 10 and len(set(expected)) > 20
    assert automaton.first_match(texts).tolist() == expected


def test_site_rules_handle_edge_case_urls(spark):
    long_path = "/en/" + "x" * 50_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?/": ("example.net", "", None, "allow"),
        "http://example.com/a.net/": ("example.com", "/a.net/", None, "allow"),
        "ftp://É.example.com/de/\n://": (
            "É.example.com",
            "/de/\n://",
            "example.com/de/",
            "block",
        ),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    }
    actual = collect_url_verdicts(
        spark, [*cases, *cases], SITE_RULES, "host", "path", "rule", "verdict"
    )
    assert actual == [*cases.values()] * 2


def test_wildcards_tie_breaking_and_default_verdict(spark):
    rules = [
        Rule("block", "*", "/*.exe$"),
        Rule("allow", "CDN?.example.org"),
        Rule("block", "cdn?.example.???"),
        Rule("allow", "example.org"),
    ]
    urls = [
        "h://a.b/c/d.exe",
        "h://a.b/d.exe.txt",
        "h://cdn1.example.org/",
        "h://x.example.org/",
    ]
    assert collect_url_verdicts(
        spark, urls, rules, "rule", "verdict", default="review"
    ) == [
        ("*/*.exe$", "block"),
        (None, "review"),
        ("cdn?.example.???/", "block"),
        ("example.org/", "allow"),
    ]
    assert collect_url_verdicts(spark, urls, [], "verdict") == ["allow"] * 4
    with pytest.raises(ValueError):
        Rule("maybe", "example.org")


def test_page_verdicts_match_sql_on_sample_corpus(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{corpus_dir}/pages.parquet'")
        expected = connection.sql(PAGE_VERDICTS_SQL).fetchall()
    assert_same_rows(page_verdicts(spark, corpus_dir), expected)
