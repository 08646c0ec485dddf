"""Round-trip tests for rendered XML records and documents."""

import pytest

from stakefile.defaults import RUN_TIME
from stakefile.functions.markup import Element, raw_value
from stakefile.reports import casino
from stakefile.settings import Profile
from stakefile.sources.warehouse import read_table
from tests.support.by_hand import parse, shape, xml_path
from tests.support.layout import envelope
from tests.support.tables import create_df


def test_computed_record_size_matches_rendered_byte_length(spark, odd_dir):
    record = casino.record(Profile(brand='Zo\xeb & "Co"'), RUN_TIME)
    totals_df = casino.compute_totals(read_table(spark, odd_dir, "casino_kpi"))
    for xml, size in (
        totals_df.withColumn("xml", record.text)
        .selectExpr("xml", record.size)
        .collect()
    ):
        assert size == len(xml.encode())
        assert parse(xml.encode()).getAttribute("brandId") == 'Zo\xeb & "Co"'


def test_values_distinguish_which_same_named_attribute_is_null(spark):
    list_element = Element(
        "list",
        Element("item", amount=raw_value("a")),
        Element("item", amount=raw_value("b")),
    )
    df = create_df(spark, "a int, b int", [(5, None), (None, 5)])
    assert df.selectExpr(list_element.compact().values).distinct().count() == 2


def _expected_indents(tree, level=0):
    yield 2 * level
    for child in tree[2]:
        yield from _expected_indents(child, level + 1)
    if tree[2]:
        yield 2 * level
