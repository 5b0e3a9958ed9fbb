"""Extraction from stored tariff pages and statistics on made-up inputs."""

from __future__ import annotations

import datetime

from clearway import schemas
from clearway.operators import tariff

D = datetime.date(2024, 1, 1)


def block(kind, measures, tail=16):
    """A measure block: type, 18 blank lines, then 20 lines per measure."""
    text = kind + "\n" * 19
    for area, mtype, rate in measures:
        text += area + "\n\n" + mtype + "\n\n" + rate + "\n" * tail
    return f'<div class="meas-header">{text}</div>'


def page(code="0901 21 00 00", desc="<li>Coffee</li>\n" + " " * 35 + "<li>Roasted</li>", blocks=()):
    # A made-up page in the tariff browser's layout.
    return (f'<html><span class="smaller-title">{code}</span><ul class="nostyle">{desc}</ul>'
            '<table class="table-nopadding"><tr><td>Footnotes: none &amp; more</td></tr></table>'
            '<table class="table-nopadding bottom-aligned"><tr><td>Supplementary unit: p/st</td></tr></table>'
            + "".join(blocks) + "</html>")


def test_fields_and_measures(spark):
    html = page(blocks=[
        block("Tariff measures", [("ERGA OMNES", "Third country duty", "7.50 %"),
                                  ("CN - China", "Definitive anti-dumping duty", "48.5 %")]),
        block("Import control", [("ERGA OMNES", "Third country duty", "9 %")]),
        block("Tariff measures", [("ERGA OMNES", "Third country duty", "1 %")], tail=3),
    ])
    pages = spark.createDataFrame([("0901210000", D, html), ("0902000000", D, "<div class=\"error\">x</div>")],
                                  schemas.TARIFF_PAGES)
    fields = {r.hs_code: r for r in tariff.tariff_page_fields(pages).collect()}
    good = fields["0901210000"]
    assert good.title_code == "0901210000"
    assert good.description == "Coffee /Roasted"
    assert good.footnotes == " none & more"
    assert good.supplementary_unit == " p/st"
    assert good.complete is True
    assert fields["0902000000"].complete is False and fields["0902000000"].description is None
    measures = sorted((r.block_no, r.measure_no, r.area, r.measure_type, r.rate)
                      for r in tariff.tariff_measures(pages).collect())
    # The third block is cut short (fewer than 39 lines) and has no measures.
    assert measures == [(1, 1, "ERGA OMNES", "Third country duty", "7.50 %"),
                        (1, 2, "CN - China", "Definitive anti-dumping duty", "48.5 %"),
                        (2, 1, "ERGA OMNES", "Third country duty", "9 %")]
    facts = {r.hs_code: r for r in tariff.tariff_facts(pages).collect()}
    assert facts["0901210000"].duty == "7.50 %" and facts["0901210000"].anti_dumping is True
    assert facts["0902000000"].duty is None and facts["0902000000"].anti_dumping is False


def test_latest_page_on_or_before_audit_date(spark):
    pages = spark.createDataFrame(
        [("901210000", datetime.date(2023, 1, 1), "old"), ("0901210000", datetime.date(2024, 6, 1), "new"),
         ("0901210000", datetime.date(2026, 1, 1), "future"), ("TBD", datetime.date(2023, 1, 1), "junk")],
        schemas.TARIFF_PAGES)
    got = [(r.hs_code, r.html) for r in tariff.latest_tariff_pages(pages, "2025-01-31").collect()]
    assert got == [("0901210000", "new")]


def test_benchmark_price(spark):
    bodies = [
        ("11111111", '{"rows":[{"country":"BE","samples":{"2021":{"importValue":"1.234.567","importQuantity":"1.000"}}},'
                     '{"country":"FR","samples":{"2021":{"importValue":5,"importQuantity":12}}}]}'),
        ("22222222", '{"rows":[{"country":"BE","samples":{"2021":{"importValue":5,"importQuantity":0}}}]}'),
        ("33333333", '{"rows":[]}'),
        ("44444444", '{"rows":[{"country":"BE","samples":{"2020":{"importValue":5,"importQuantity":1}}}]}'),
        ("55555555", '{"rows":[{"country":"BE","samples":{"2021":{"importValue":5'),
        ("66666666", '{"partner":"CN"}'),
    ]
    raw = spark.createDataFrame(bodies, schemas.TRADE_STATS_RAW)
    got = {r.cn8: (r.benchmark_eur_kg, r.resolved) for r in tariff.benchmark_price(raw).collect()}
    assert got["11111111"] == (round((1234567 + 5) / (1000 + 12), 2), True)
    assert got["22222222"] == (0.0, True)
    assert got["33333333"] == (0.0, True)
    assert got["44444444"] == (None, False)
    assert got["55555555"] == (None, False)
    assert got["66666666"] == (None, False)


def test_nested_elements_come_out_whole(spark):
    """Lists within the description and blocks within a block don't end it early."""
    nested = ("<li>Coffee<ul><li>, raw</li><ul></ul></ul> and</li>" + "<li> roasted</li>")
    inner = block("Tariff measures", [("ERGA OMNES", "<div>Third <div>country</div></div> duty", "7.50 %")])
    outer = '<div class="wide meas-header"> outer <div>' + inner + "</div> end</div>"
    pages = spark.createDataFrame([("1", D, page(desc=nested, blocks=[outer, inner]))], schemas.TARIFF_PAGES)
    assert tariff.tariff_page_fields(pages).first().description == "Coffee, raw and roasted"
    found = sorted((r.block_no, r.area, r.measure_type, r.rate) for r in tariff.tariff_measures(pages).collect())
    assert found[-2:] == [(2, "ERGA OMNES", "Third country duty", "7.50 %"), (3, "ERGA OMNES", "Third country duty", "7.50 %")]


def test_only_whole_class_names_count(spark):
    other = ('<span class="not-smaller-title">1</span><span data-class="smaller-title">2</span>'
             '<span class="smaller-titles">3</span><div class="no-meas-header">x</div>')
    html = other + page(code="0901 21").replace('class="smaller-title"', 'id="t" class="big smaller-title\nbold"')
    row = tariff.tariff_page_fields(spark.createDataFrame([("1", D, html)], schemas.TARIFF_PAGES)).first()
    assert row.title_code == "090121" and row.complete


def test_half_characters_do_not_stop_a_page(spark):
    """An emoji written as its two UTF-16 halves."""
    broken = "&#55357;&#56832; &#xD83D; &#128512;"
    html = page(desc=broken, blocks=[block("Tariff measures", [(broken, "Third country duty", "1 %")])])
    pages = spark.createDataFrame([("1", D, html)], schemas.TARIFF_PAGES)
    expected = "\ufffd\ufffd \ufffd \U0001F600"
    assert tariff.tariff_page_fields(pages).first().description == expected
    assert tariff.tariff_measures(pages).first().area == expected
    assert tariff.tariff_facts(pages).first().duty == "1 %"
