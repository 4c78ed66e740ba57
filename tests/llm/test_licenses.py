import textwrap
from importlib.resources import files

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EXPECTED_CLEAN_TEXTS,
    generate_text,
    table,
    make_dirty_docs,
)
from wordloom.llm import queries
from wordloom.llm.license_texts import APACHE_HEADER, MIT, get_common_licenses
from wordloom.llm.licenses import scan_licenses


def run_license_scan(spark, texts, known_licenses=None):
    rows = scan_licenses(table(spark, dict(enumerate(texts))), known_licenses).collect()
    return [tuple(row[1:]) for row in sorted(rows)]


def test_query_detects_license_notices_in_sample_data(
    spark, sample_tables, sample_texts
):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    rows = queries.document_licenses(spark, sample_tables).collect()
    actual = {row.doc_id: row.licenses for row in rows}
    assert any(actual.values()) and actual == {
        doc_id: [name for notice, name in notices.items() if notice in text.split("\n")]
        for doc_id, text in sample_texts.items()
    }


def test_each_known_license_text_matches_its_own_id(spark):
    names, texts = zip(*get_common_licenses())
    assert [full_match for _, full_match in run_license_scan(spark, texts)] == list(
        names
    )


def test_ignores_formatting_spelling_variants_and_copyright_lines(spark):
    # The copyright holders are fictional.
    variants = [
        MIT.upper(),
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2031 Ada Example\r\n\r\n{MIT}\r\n",
        f"© 1999-2004 Example & Co.\nCopyright 2005 Others. All Rights Reserved.\n{MIT}",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & "),
        "/*\n" + textwrap.indent(textwrap.fill(MIT, 20), " * ") + "\n */",
    ]
    assert [full_match for _, full_match in run_license_scan(spark, variants)] == [
        "MIT"
    ] * len(variants)


def test_modified_license_text_does_not_match(spark):
    non_matching = [
        MIT.replace("without\nrestriction", "with restriction"),
        MIT[:-40],
        *EDGE_CASE_TEXTS,
    ]
    non_matching += [
        "Not released under the MIT License.",
        "Licensed under CC BY-NC 3.0.",
    ]
    assert run_license_scan(spark, non_matching) == [([], None)] * len(non_matching)


def test_detects_headers_and_notices_in_long_texts(spark):
    header = textwrap.indent(
        f"Copyright 2030 Nobody\n\n{APACHE_HEADER}", "# ", lambda _: True
    )
    text = f"{header}\n\n{generate_text(0, 60_000)}\nSPDX-License-Identifier: CC0-1.0\n{generate_text(1, 9)}"
    assert run_license_scan(spark, [text]) == [(["Apache-2.0", "CC0-1.0"], None)]


def long_text(license_id):
    return (files("wordloom.llm") / "long_licenses" / f"{license_id}.txt").read_text(
        "utf-8"
    )


def test_long_licenses_match_as_full_texts(spark):
    names = [
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    apache = long_text("Apache-2.0")
    # The copyright holder and the modified license text are fictional.
    filled_in = apache.replace("[yyyy] [name of copyright owner]", "2031 Ada Example")
    modified = apache.replace("irrevocable", "revocable")
    texts = [
        *map(long_text, names),
        filled_in,
        apache.partition("APPENDIX")[0],
        modified,
    ]
    assert [full_match for _, full_match in run_license_scan(spark, texts)] == [
        *names,
        *["Apache-2.0"] * 2,
        None,
    ]


def test_detects_multi_paragraph_licenses_embedded_in_text(spark):
    cases = [(name, text) for name, text in get_common_licenses() if "\n\n" in text]
    cases += [("Apache-2.0", long_text("Apache-2.0").partition("APPENDIX")[2])]
    cases += [("Apache-2.0", APACHE_HEADER.replace("icense", "icence"))]
    # The modified license texts are fictional.
    non_matching = [f"{MIT} Except on Sundays.", MIT.replace("above", "below")]
    texts = [*(text for _, text in cases), *non_matching]
    actual = run_license_scan(
        spark,
        [
            f"{generate_text(0, 50)}\n\n{text}\n\n{generate_text(1, 50)}"
            for text in texts
        ],
    )
    assert [
        name
        for (name, _), (ids, full_match) in zip(cases, actual)
        if name not in ids or full_match
    ] == []
    assert actual[len(cases) :] == [([], None)] * len(non_matching)


def test_custom_licenses_can_exceed_broadcast_limit(cramped_spark):
    rows = [
        ("B", "1. Be kind."),
        ("A", "(a) be kind"),
        ("A", None),
        (None, "x"),
        ("C", "..."),
    ]
    licenses_df = cramped_spark.createDataFrame(rows, "license_id string, text string")
    texts = ["* Be kind!", "x", "", None]
    assert run_license_scan(cramped_spark, texts, licenses_df) == [
        (["A", "B"], "A"),
        *[([], None)] * 3,
    ]


def test_handles_dirty_and_empty_input(spark):
    rows = scan_licenses(make_dirty_docs(spark)).collect()
    assert sorted(map(tuple, rows)) == [
        (doc_id, [], None) for doc_id in EXPECTED_CLEAN_TEXTS
    ]
    assert run_license_scan(spark, []) == []
