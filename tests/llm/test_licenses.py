import re
import textwrap
from collections import Counter
from itertools import pairwise
from math import hypot, log

from pyspark.sql import functions as F

from spokehouse.llm.license_templates import TEMPLATES
from spokehouse.llm.licenses import scan_licenses, compute_template_similarity
from spokehouse.runtime import create_literal_df
from tests.comparison import assert_rows
from tests.llm.texts import prose

SCHEMA = "repo string, path string, text string"


def format_license_text(license_id: str, prefix: str = "") -> str:
    text = next(text for name, text in TEMPLATES if name == license_id)
    return textwrap.indent(textwrap.fill(text, 70), prefix)


def test_in_file_notice_takes_precedence_over_nearest_license_file(spark):
    # The files are synthetic and the copyright holder is fictional.
    bsd_header = (
        "// Copyright Example Org. All rights reserved.\n//\n"
        + format_license_text("BSD-3-Clause", "// ")
    )
    trailing_notice_text = f"{prose(1, 20_000)}\nLicensed under CC BY-NC 4.0."
    cases = [
        (
            "a",
            "LICENSE",
            f"Copyright 2020 Example Org\n\n{format_license_text('MIT')}",
            "MIT",
            "LICENSE",
        ),
        ("a", "src/deep/main.py", "print(1)", "MIT", "LICENSE"),
        ("a", "src/deep/main.py", "print(1)", "MIT", "LICENSE"),
        ("a", "src/license.py", "def check_license(key): ...", "MIT", "LICENSE"),
        (
            "a",
            "src/tool.py",
            f"{format_license_text('GPL-2.0', '# ')}\nimport os",
            "GPL-2.0",
            "src/tool.py",
        ),
        ("a", "src/lib.c", bsd_header, "BSD-3-Clause", "src/lib.c"),
        (
            "a",
            "src/tag.rs",
            "// SPDX-License-Identifier: MPL-2.0",
            "MPL-2.0",
            "src/tag.rs",
        ),
        (
            "a",
            "vendor/COPYING",
            format_license_text("GPL-3.0"),
            "GPL-3.0",
            "vendor/COPYING",
        ),
        (
            "a",
            "vendor/LICENSE",
            "Released under the ISC License",
            "ISC",
            "vendor/LICENSE",
        ),
        ("a", "./vendor//x/y.c", None, "GPL-3.0", "vendor/COPYING"),
        ("a", "vendored/z.c", "", "MIT", "LICENSE"),
        ("a", "odd/Licence.txt", "Ask us first.", "NOASSERTION", "odd/Licence.txt"),
        ("a", "odd/w.c", "int w;", "NOASSERTION", "odd/Licence.txt"),
        ("a", None, "no path", None, None),
        ("b", "src/main.py", "print(1)", None, None),
        ("b", "essay.txt", trailing_notice_text, "CC-BY-NC-4.0", "essay.txt"),
        (
            None,
            "LICENSE.md",
            format_license_text("Apache-2.0"),
            "Apache-2.0",
            "LICENSE.md",
        ),
        (None, "x", "x", "Apache-2.0", "LICENSE.md"),
    ]
    files_df = create_literal_df(spark, [case[:3] for case in cases], SCHEMA)
    scanned_df = scan_licenses(
        files_df.withColumns({"license": F.lit(1), "directory": F.lit("kept")})
    )
    assert scanned_df.columns[:4] == ["repo", "path", "directory", "license"]
    rows = scanned_df.collect()
    actual = [(row.repo, row.path, row.license, row.license_path) for row in rows]
    assert_rows(
        actual,
        [
            (repo, path, license_id, license_path)
            for repo, path, _, license_id, license_path in cases
        ],
    )
    expected_origin_counts = {"license_file": 5, "header": 4, "inherited": 7, "none": 2}
    assert Counter(row.origin for row in rows) == expected_origin_counts


def test_cosine_similarity_matches_tfidf_reference(spark, without_broadcasts):
    templates = {
        "A": "use it freely, use it well",
        "B": "do not use it",
        "C": "share alike 2.0",
    }
    texts = ["Use it, use it, use it well and share", "share alike 2.0", "unrelated"]

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\d+\.\d+|\w+", text.lower())
        return Counter([*words, *pairwise(words)])

    def compute_tfidf(text: str) -> dict:
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            t: (1 + log(n)) * (1 + log(4 / (1 + doc_freq[t])))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / hypot(*weights.values()) for term, weight in weights.items()
        }

    expected = [
        (
            index,
            name,
            sum(
                w * compute_tfidf(template).get(term, 0)
                for term, w in compute_tfidf(text).items()
            ),
        )
        for index, text in enumerate(texts)
        for name, template in templates.items()
    ]
    similarity_df = compute_template_similarity(
        create_literal_df(spark, enumerate(texts), "id int, text string"),
        create_literal_df(spark, templates.items(), "license string, text string"),
    )
    assert_rows(similarity_df.drop("evidence"), [row for row in expected if row[2]])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_literal_df(spark, [], SCHEMA)).collect() == []
