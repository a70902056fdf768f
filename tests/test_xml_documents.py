"""XML helpers on deep, nested and differently encoded documents (all made up for the test)."""

from __future__ import annotations

import json

import pytest

from skein.operators import formats as FM
from skein.operators import routes as R

LEVELS = 10_000


@pytest.fixture(scope="module")
def deep(spark):
    body = "<a>" * LEVELS + '<b k="1">x</b>' + "</a>" * LEVELS
    return spark.createDataFrame([("m", 0, body)], "msg_id string, offset bigint, body string")


def test_documents_of_any_depth(deep):
    (leaf,) = FM.xml_leaves(deep, ["msg_id"]).collect()
    assert leaf.path == "a." * LEVELS + "b" and leaf.text == "x"
    assert [r.node for r in R.split_xpath(deep, "//b").collect()] == ['<b k="1">x</b>']
    assert [r.msg_id for r in R.filter_xpath(deep, "//b='x'").collect()] == ["m"]
    (row,) = FM.xml_to_json(deep).collect()
    assert row.error is None and row.json == '{"a":' * LEVELS + '{"b":{"k":"1","content":"x"}}' + "}" * LEVELS + "\n"


def test_selected_elements_keep_their_content(spark):
    body = (
        '<?xml version="1.0" encoding="ISO-8859-1"?><r xmlns="urn:a" xmlns:q="urn:b"><i q:n=\'"é"\' xmlns:q="urn:c">'
        "Zoë &amp; <![CDATA[<co>]]><!-- note --><?go on?><i/></i><e></e></r>"
    )
    df = spark.createDataFrame([("m", 0, body)], "msg_id string, offset bigint, body string")
    nodes = [r.node for r in R.split_xpath(df, "//a:i", {"a": "urn:a"}).orderBy("part_no").collect()]
    assert nodes == [
        '<i xmlns:q="urn:c" q:n="&quot;é&quot;" xmlns="urn:a">Zoë &amp; <![CDATA[<co>]]><!-- note --><?go on?><i/></i>',
        '<i xmlns="urn:a" xmlns:q="urn:c"/>',
    ]


def test_feed_entries_have_their_own_text(spark):
    atom = (
        '<feed xmlns="http://www.w3.org/2005/Atom"><x><entry><title>elsewhere</title></entry></x>'
        '<entry a="/>"/><entry><title>é</title>/></entry ><entry></entry></feed>'
    )
    rss = "<rss><item><title>outside</title></item><channel><title>t</title><item><title>in</title><item/></item></channel></rss>"
    df = spark.createDataFrame([("a", atom), ("r", rss), ("n", "<feeds/>"), ("b", "<rss>")], "url string, body string")
    found = [(r.origin, r.entry_no, r.title, r.entry) for r in FM.feed_entries(df, "url").orderBy("origin", "entry_no").collect()]
    assert found == [
        ("a", 0, None, '<entry a="/>"/>'), ("a", 1, "é", "<entry><title>é</title>/></entry >"), ("a", 2, None, "<entry></entry>"),
        ("r", 0, "in", "<item><title>in</title><item/></item>"),
    ]


def test_json_of_mixed_content(spark):
    body = '<r a="1"><a>2</a><b/>one<b>x<c/>y</b>two</r>'
    (row,) = FM.xml_to_json(spark.createDataFrame([(body,)], "body string")).collect()
    assert json.loads(row.json) == {"r": {"a": ["1", "2"], "b": ["", {"c": "", "content": ["x", "y"]}], "content": ["one", "two"]}}
