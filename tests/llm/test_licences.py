import math
import re
import textwrap
from collections import Counter

import pytest

from gatemeter.llm.licence_templates import PROPRIETARY, TEMPLATES
from gatemeter.llm.licences import scan_licences
from tests.llm.support import random_text, with_conflicting_columns

LICENCE_TEXTS = dict(reversed(TEMPLATES))


def make_files_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, repository string, path string, text string"
    )


def comment_out(text):
    return "\n".join(f"# {line.strip()}" for line in text.splitlines())


def test_resolves_licence_from_notice_or_nearest_licence_file(spark):
    copyright_line = "Copyright (c) 2021 Made Up Ltd. All rights reserved.\n\n"
    code = random_text("code", 300)
    cases = [
        ("r", "LICENSE", copyright_line + LICENCE_TEXTS["MIT"], "MIT", "LICENSE"),
        ("r", "main.py", code, "MIT", "LICENSE"),
        (
            "r",
            "a/COPYING.txt",
            copyright_line + LICENCE_TEXTS["BSD-3-Clause"],
            "BSD-3-Clause",
            "a/COPYING.txt",
        ),
        ("r", "a/b/c/deep.py", None, "BSD-3-Clause", "a/COPYING.txt"),
        ("r", "./a//odd.py", "", "BSD-3-Clause", "a/COPYING.txt"),
        ("r", "ab/near.py", "We renewed the fishing licence.", "MIT", "LICENSE"),
        ("r", "ab/license.py", code, "MIT", "LICENSE"),
        (
            "r",
            "a/x.py",
            f"{comment_out(LICENCE_TEXTS['Apache-2.0'])}\n{code}",
            "Apache-2.0",
            "a/x.py",
        ),
        (
            "r",
            "a/y.c",
            comment_out(LICENCE_TEXTS["BSD-2-Clause"]),
            "BSD-2-Clause",
            "a/y.c",
        ),
        ("r", "a/z.c", comment_out(LICENCE_TEXTS["LGPL-2.1"]), "LGPL-2.1", "a/z.c"),
        (
            "r",
            "s.go",
            f"// SPDX-License-Identifier: GPL-2.0\n{code}",
            "GPL-2.0",
            "s.go",
        ),
        (
            "r",
            "z.md",
            f"{random_text(1, 50_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "z.md",
        ),
        (
            "r",
            "own/LICENSE",
            "Ask us before you do anything with this.",
            None,
            "own/LICENSE",
        ),
        ("r", "own/secret.py", code, None, "own/LICENSE"),
        ("r", None, code, None, None),
        ("other", "main.py", code, None, None),
        (None, "LICENSE-A", "All rights reserved.", PROPRIETARY, "LICENSE-A"),
        (None, "LICENSE-B", "All rights reserved.", PROPRIETARY, "LICENSE-B"),
        (None, "tied/file", code, PROPRIETARY, "LICENSE-B"),
    ]
    indexed_cases = [*enumerate(cases), (1, cases[1]), (None, cases[1])]
    files_df = with_conflicting_columns(
        make_files_df(spark, [(n, *case[:3]) for n, case in indexed_cases])
    )
    actual = scan_licences(files_df)["doc_id", "licence", "licence_path"].collect()
    assert Counter(map(tuple, actual)) == Counter(
        (n, *case[3:]) for n, case in indexed_cases
    )


def test_licence_file_title_takes_precedence_over_mentioned_licences(spark):
    # The titles are real; the body text is synthetic.
    body = f"{random_text('terms', 200)}\n\nOther works may carry this notice:\n{LICENCE_TEXTS['GPL-3.0']}"
    cases = [
        ("COPYING", "  GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991", "GPL-2.0"),
        (
            "COPYING",
            "GNU LESSER GENERAL PUBLIC LICENSE\r\nVersion 3, 29 June 2007",
            "LGPL-3.0",
        ),
        ("LICENSE.md", "# Mozilla Public License\n\n## Version 1.1", "MPL-1.1"),
        (
            "LICENSE",
            "GNU Free Documentation License\nVersion 1.3, 3 November 2008",
            "GFDL-1.3",
        ),
        ("LICENSE", "Our terms", "GPL-3.0"),
        ("notes.txt", "Apache License, Version 2.0 was not chosen.", "GPL-3.0"),
    ]
    rows = [
        (n, str(n), path, f"{title}\n\n{body}")
        for n, (path, title, _) in enumerate(cases)
    ]
    actual = dict(
        scan_licences(make_files_df(spark, rows))["doc_id", "licence"].collect()
    )
    assert actual == {doc_id: case[2] for doc_id, case in enumerate(cases)}


def test_headers_and_line_wrapped_notices_match_in_full(spark):
    code, cases = random_text("code", 40), []
    lgpl_notice = "Licensed under the GNU Lesser General Public License, version 2.1."
    for licence in (
        "Unlicense",
        "GPL-2.0",
        "GPL-3.0",
        "AGPL-3.0",
        "MPL-2.0",
        "MIT",
        "ISC",
    ):
        licence_text = " ".join(LICENCE_TEXTS[licence].split())
        for width in (30, 50, 72):
            sentences = [
                textwrap.fill(sentence, width)
                for sentence in re.split(r"(?<=\.) (?=[A-Z])", licence_text)
            ]
            header = comment_out("\n\n".join(sentences))
            cases += [
                (licence, f"{header}\n{code}"),
                (licence, f"{code}\n\n{header}\n\n{code}"),
            ]
            cases.append((licence, "/*\n" + "\n\n".join(sentences) + f"\n*/ {code}"))
    for width in (12, 20, 40):
        cases.append(
            (
                "LGPL-2.1",
                comment_out(textwrap.fill(f"{code}. {lgpl_notice} {code}", width)),
            )
        )
    rows = [
        (doc_id, "r", f"{doc_id}.c", text) for doc_id, (_, text) in enumerate(cases)
    ]
    actual = scan_licences(make_files_df(spark, rows))[
        "doc_id", "licence", "similarity"
    ].collect()
    expected = [(n, licence, pytest.approx(1)) for n, (licence, _) in enumerate(cases)]
    assert sorted(map(tuple, actual)) == expected


def test_detects_custom_template_but_ignores_bare_name_or_version(spark):
    # The German licence text is synthetic.
    custom_text = "Dieses Werk darf jeder frei nutzen und weitergeben."
    code = random_text("code", 40)
    texts = [
        f"{code}. {custom_text} {code}",
        f"# Version 2.0\n{code}",
        "# Version 1.2",
        "At the MIT.",
    ]
    files_df = make_files_df(
        spark,
        [(doc_id, "r", f"{doc_id}.py", text) for doc_id, text in enumerate(texts)],
    )
    actual = scan_licences(files_df, [*TEMPLATES, ("Frei", custom_text)])[
        "doc_id", "licence"
    ].collect()
    assert dict(actual) == {0: "Frei", 1: None, 2: None, 3: None}


def test_similarity_equals_tf_idf_cosine(spark):
    templates = [
        ("A", "licence to use and to copy"),
        ("B", "licence to read"),
        ("C", "no rights"),
    ]
    notice = "a licence to use and to use again"

    def count_terms(text):
        words = text.split()
        return Counter(words + list(zip(words, words[1:])))

    def tf_idf_unit_vector(text):
        doc_freqs = {
            t: sum(t in count_terms(template) for _, template in templates)
            for t in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(3 / (doc_freqs[term] or 3)))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    notice_vector = tf_idf_unit_vector(notice)
    template_vector = tf_idf_unit_vector(templates[0][1])
    cosine = sum(
        weight * template_vector.get(term, 0) for term, weight in notice_vector.items()
    )
    (row,) = scan_licences(
        make_files_df(spark, [(1, "r", "f", notice)]), templates
    ).collect()
    assert (row.licence, row.origin, row.similarity) == (
        "A",
        "own",
        pytest.approx(cosine),
    )


def test_sample_licence_lines_are_recognised(spark, sample_dir):
    licence_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": PROPRIETARY,
    }
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected = {
        row.doc_id: (
            licence_by_phrase[match[0]]
            if (match := re.search("|".join(licence_by_phrase), row.text))
            else None
        )
        for row in docs.collect()
    }
    files_df = docs.selectExpr("*", "source AS repository", "string(doc_id) AS path")
    assert dict(scan_licences(files_df)["doc_id", "licence"].collect()) == expected


def test_empty_table(spark):
    assert scan_licences(make_files_df(spark, [])).collect() == []
