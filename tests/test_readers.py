"""Test XML page and JSON document parsing. All inputs are synthetic, some deliberately corrupt."""

import json
import random
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, expr, lit, repeat, when

from deedmill.operators import documents, pages, queries
from deedmill.session import session_options
from tests import feed
from tests.compare import assert_same_rows

ITEM = "<item><aptNm>a</aptNm></item>"


def _build_page_xml(items: str) -> str:
    return f"<response><header/><body><items>{items}</items></body></response>"


PAGES = [
    *map(
        _build_page_xml,
        ["", " ", "text", ITEM, ITEM * 3, "<item/>", f"\n {ITEM}\n <other/>{ITEM}"],
    ),
    *[
        _build_page_xml(f"<item>{fields}</item>")
        for fields in [
            "<aptNm> a &amp; b &#x3000;&#32;</aptNm><floor> </floor>",
            "<aptNm>&#160;a\t\n</aptNm><floor>007</floor>",
            "<aptNm>a <![CDATA[<b>]]> <!-- note -->c</aptNm>",
            '<aptNm lang="ko">😀 "q" \\ ]</aptNm>',
            "<aptNm>null</aptNm><extra><floor>1</floor></extra>",
            f"<aptNm>{'가 &amp; ' * 20_000}</aptNm>",
            "<aptNm>a & b</aptNm>",
            "<aptNm>a&nbsp;</aptNm>",
            "<aptNm>a</floor>",
            "<aptNm>right</aptNm><APTNM>wrong</APTNM><Floor >9</Floor >",
            "<aptNm><![CDATA[<APTNM>]]></aptNm>",
        ]
    ],
    _build_page_xml(f"<ITEM><aptNm>wrong</aptNm></ITEM><Item/>{ITEM}"),
    _build_page_xml(
        f"{ITEM}</items><items/><ITEMS>{ITEM}</ITEMS><items><item><floor>2</floor></item>"
    ),
    _build_page_xml(f"{ITEM}</items></body><body><items>{ITEM}"),
    f'<!DOCTYPE response [<!ELEMENT response ANY><!-- ]> --><!ENTITY e "]>">]>{_build_page_xml(ITEM)}',
    f'\ufeff<?xml version="1.0"?>\n<!-- note -->{_build_page_xml(ITEM)}\n',
    f' <?xml version="1.0"?>{_build_page_xml(ITEM)}',
    _build_page_xml(ITEM)[:-3],
    _build_page_xml(ITEM) + "junk",
    _build_page_xml(ITEM) * 2,
    _build_page_xml(ITEM).replace("response", "refusal"),
    _build_page_xml(ITEM).replace("<header/>", "<header><open></header>"),
    "<response><header/></response>",
    "",
]


def _generate_corrupted_copies(
    text: str, fragments: list[str], n_copies: int = 3_000
) -> list[str]:
    """Return copies of the text, each with a short random span replaced by a random fragment."""
    rng = random.Random(1)
    offsets = [rng.randrange(len(text) + 1) for _ in range(n_copies)]
    return [
        text[:offset]
        + rng.choice(fragments)
        + text[offset + rng.choice([0, 0, 1, 2, 7]) :]
        for offset in offsets
    ]


CORRUPTED_PAGES = _generate_corrupted_copies(
    _build_page_xml(f"{ITEM}<item><floor>1</floor><note>x &amp; y</note></item>"),
    [
        "",
        "",
        " ",
        "x",
        "<",
        ">",
        "&",
        "/",
        "\x01",
        "]]>",
        "<b/>",
        "<!---->",
        "<item/>",
        "</item>",
    ],
)
CORRUPTED_DOCUMENTS = _generate_corrupted_copies(
    '{"response": {"head": {"a": "b"}, "body": {"items": {"item": [{"aptNm": "a"}, {"n": ""}]}}}}',
    [
        "",
        "",
        " ",
        "x",
        ",",
        ":",
        "\\",
        "\n",
        *"[]{}'\"",
        "null",
        "{},",
        '"a":1,',
        '"x",',
        "/**/",
    ],
)


def _try_parse_xml(xml: str) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        return None


def _get_field_text(field: ElementTree.Element | None) -> str | None:
    """Return the field's trimmed text, with any child elements serialized as part of it."""
    if field is None:
        return None
    inner_xml = [
        ElementTree.tostring(child, "unicode", short_empty_elements=False)
        for child in field
    ]
    return "".join([field.text or "", *inner_xml]).strip(" \t\r\n") or None


def _create_api_pages_df(spark, bodies):
    rows = [
        feed.make_request(body, request_id=request_id)
        for request_id, body in enumerate(bodies)
    ]
    return feed.make_df(spark, "api_pages", rows)


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
@pytest.mark.parametrize("bodies", [PAGES, CORRUPTED_PAGES], ids=["odd", "damaged"])
def test_page_items_match_strict_xml_parser(spark, bodies, case_sensitive):
    expected = [
        (
            request_id,
            item_no,
            _get_field_text(item.find("aptNm")),
            _get_field_text(item.find("floor")),
        )
        for request_id, root in enumerate(map(_try_parse_xml, bodies))
        if root is not None and root.tag == "response"
        for item_no, item in enumerate(root.findall("body/items/item"), start=1)
    ]
    with session_options(spark, {"spark.sql.caseSensitive": case_sensitive}):
        items = pages.explode_page_items(
            pages.parse_pages(_create_api_pages_df(spark, bodies))
        )
        assert_same_rows(
            items.select("request_id", "item_no", "aptnm", "floor"), expected
        )


def test_total_count_tag_is_case_sensitive(spark):
    xml = feed.make_page([]).replace("totalCount", "TOTALCOUNT")
    parsed = pages.parse_pages(_create_api_pages_df(spark, [xml]))
    assert_same_rows(parsed.select("total_count", "page_size"), [(None, 10)])


def test_deeply_nested_page_is_converted_to_json(spark):
    nested_df = _create_api_pages_df(
        spark, [_build_page_xml(ITEM + "<a>" * 1_200 + "</a>" * 1_200)]
    )
    [(_, document)] = pages.convert_pages_to_json(nested_df).collect()
    assert (
        document.count('"a": {') == 1_199
        and f'\n{" " * 4 * 1_203}"a": null\n' in document
    )


def test_error_responses_are_reported_with_code_and_message(spark):
    header = (
        "<header><resultCode>22</resultCode><resultMsg> LIMIT </resultMsg></header>"
    )
    requests = _create_api_pages_df(
        spark,
        [
            f"<response>{header}</response>",
            _build_page_xml(ITEM),
            _build_page_xml(ITEM)[:-1],
        ],
    )
    columns = ("request_id", "result_code", "result_message")
    unreadable_df = pages.find_unreadable_responses(requests).select(*columns)
    assert_same_rows(unreadable_df, [(0, "22", "LIMIT"), (2, None, None)])


def test_json_conversion_produces_exact_format(spark):
    xml = '<r v="1"> t <a>01</a><b/><a k="2"> 가&quot; </a></r>'
    expected = """{
    "r": {
        "@v": "1",
        "a": [
            "01",
            {
                "@k": "2",
                "#text": "가\\""
            }
        ],
        "b": null,
        "#text": "t"
    }
}"""
    assert_same_rows(
        pages.convert_pages_to_json(_create_api_pages_df(spark, [xml, xml[:-1], None])),
        [(0, expected)],
    )


def _element_to_value(element: ElementTree.Element):
    children = {}
    for child in element:
        children.setdefault(child.tag, []).append(_element_to_value(child))
    members = {
        tag: values if len(values) > 1 else values[0]
        for tag, values in children.items()
    }
    return members or (element.text or "").strip(" \t\r\n") or None


def test_json_conversion_preserves_all_elements_of_sample_pages(spark, sample_dir):
    request_rows = pq.read_table(f"{sample_dir}/api_pages.parquet").to_pylist()
    roots = {
        row["request_id"]: _try_parse_xml(row["body"])
        for row in request_rows
        if row["status_code"] == 200
    }
    expected = {
        key: {root.tag: _element_to_value(root)}
        for key, root in roots.items()
        if root is not None
    }
    converted = queries.xml_pages_to_json(spark, sample_dir).collect()
    assert len(converted) == len(expected)
    assert {key: json.loads(document) for key, document in converted} == expected


def test_parse_documents_handles_every_shape(spark):
    single_doc = feed.document({"aptNm": " a\t"})
    cases = [
        (
            feed.document([{"aptNm": "a"}, {"aptNm": ""}, {"aptnm": "x"}]),
            "array",
            ["a", "", None],
        ),
        (feed.document([None, "x", [{"aptNm": "x"}], {"aptNm": "a"}]), "array", ["a"]),
        (single_doc, "object", [" a\t"]),
        (
            single_doc.replace('"aptNm"', '"remark": "a", "remark": "b", "aptNm"'),
            "object",
            [" a\t"],
        ),
        (feed.document(['{"aptNm": "x"}', {"aptNm": '\\":'}]), "array", ['\\":']),
        ('{"response": {"body": {"items": "{\\"item\\": {}}"}}}', "empty", []),
        (feed.document([]), "empty", []),
        (feed.document(None), "empty", []),
        (feed.document('{"aptNm": "x"}'), "empty", []),
        ('{"response": {"body": {"items": null}}}', "empty", []),
        ('{"response": {"body": {}}}', "empty", []),
        *[
            (body, "unreadable", [])
            for body in (
                single_doc[:-2],
                single_doc + "}",
                single_doc + single_doc,
                f"{single_doc},{single_doc}",
                f"[{single_doc}]",
                '""',
                "",
            )
        ],
        *[
            (single_doc + suffix, "unreadable", [])
            for suffix in (',{"_end":true}', ',{"_end":true}]}')
        ],
        (single_doc.replace('"', "'"), "unreadable", []),
        ('{"response": {"header": {}, "body": "x"}}', "unreadable", []),
    ]
    uploads = [
        feed.make_upload(body, upload_id=upload_id)
        for upload_id, (body, *_) in enumerate(cases)
    ]
    parsed = documents.parse_documents(feed.make_df(spark, "raw_documents", uploads))
    actual = parsed.select("upload_id", "shape", "items.aptNm")
    assert_same_rows(
        actual, [(upload_id, *case[1:]) for upload_id, case in enumerate(cases)]
    )


def test_huge_document_is_parsed_or_flagged_unreadable_if_truncated(spark):
    prefix, suffix = feed.document({"remark": ["@"], "aptNm": "a"}).split('"@"')
    remarks = repeat(lit(f'"{"x" * 1021}",'), expr("int(130 * 1024 + id)"))
    suffix_col = when(col("id") == 0, f"null{suffix}").otherwise("")
    body = concat(lit(prefix), remarks, suffix_col)
    bodies = spark.range(2, numPartitions=1).withColumn("body", body)
    parsed = documents.parse_documents(bodies).select("shape", "items.aptNm")
    assert_same_rows(parsed, [("object", ["a"]), ("unreadable", [])])


def _get_nested_value(value, *path: str):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _extract_apt_names(document: str) -> list | None:
    try:
        body = _get_nested_value(json.loads(document), "response", "body")
    except ValueError:
        return None
    item_node = _get_nested_value(body, "items", "item")
    items = item_node if isinstance(item_node, list) else [item_node]
    names = [item.get("aptNm") for item in items if isinstance(item, dict)]
    return names if isinstance(body, dict) else None


def test_document_items_match_strict_json_parser(spark):
    uploads = [
        feed.make_upload(body, upload_id=n)
        for n, body in enumerate(CORRUPTED_DOCUMENTS)
    ]
    parsed = documents.parse_documents(feed.make_df(spark, "raw_documents", uploads))
    actual = parsed.selectExpr(
        "upload_id", "if(shape = 'unreadable', NULL, items.aptNm)"
    )
    assert_same_rows(actual, enumerate(map(_extract_apt_names, CORRUPTED_DOCUMENTS)))
