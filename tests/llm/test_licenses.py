"""License detection tests. Notices are synthetic and worded differently from the training data."""

import pyarrow as pa
import pytest

from playtally.llm import queries
from playtally.llm.arrays import flat
from playtally.llm.license_texts import generate_synthetic_examples
from playtally.llm.licenses import scan_licenses, train_license_model
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_documents,
)
from tests.support import assert_rows, rows_of, table

HELD_OUT = {
    "The code in this repository is made available under the MIT licence.": "mit",
    "// SPDX-License-Identifier: Apache-2.0": "apache",
    "Our library is open source, under the terms of the Apache License 2.0.": "apache",
    "Distributed under a BSD 3-Clause License; see the file LICENSE.": "bsd",
    "# You may share it under the terms of the GNU General\n# Public License, version 2.": "gpl",
    "This library is covered by the GNU Lesser General Public License.": "lgpl",
    "The server is offered under the GNU Affero General Public License v3.": "agpl",
    "These files fall under the Mozilla Public License 2.0.": "mpl",
    "Photo by A. Person, CC BY 2.0.": "cc-by",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "cc-by-sa",
    "Shared under CC BY-NC-SA 4.0 by its authors.": "cc-by-nc",
    "Republished under CC BY-ND 4.0.": "cc-by-nd",
    "© 2024 Example Press Ltd. ALL RIGHTS RESERVED": "proprietary",
    "The data are released under CC0 1.0.": "public-domain",
    "Licensed under the Frobnitz Community License.": "unknown",
    "This font is released under the Vexil Open License, version 1.1.": "unknown",
    "The pilot renewed her license last spring.": None,
    "Researchers at MIT released a report on public transport.": None,
    "This work is finished under the bridge.": None,
    "Er kam mit dem Zug und ging mit uns.": None,
}
URL_NOTICES = {
    "Terms: https://creativecommons.org/licenses/by-sa/3.0/deed.en": "cc-by-sa",
    "[reuse](http://creativecommons.org/licenses/by-nc-nd/4.0/)": "cc-by-nc",
    "Open access (https://creativecommons.org/licenses/by/4.0/).": "cc-by",
    "Data: creativecommons.org/publicdomain/zero/1.0/legalcode": "public-domain",
    " * @see https://opensource.org/licenses/MIT": "mit",
    "#     http://www.apache.org/licenses/LICENSE-2.0.txt": "apache",
    "Full text: <https://www.gnu.org/licenses/agpl-3.0.html>": "agpl",
}
NON_LICENSE_TEXTS = [
    "My uncle finally got his hunting licence in March.",
    "The council suspended the bar's license for two weeks.",
    "You need a license to operate a crane.",
    "Police traced the license plate to a rented van.",
    "The couple picked up their marriage license on Friday.",
    "Downloads are listed at https://www.example.org/files/4.0/",
]


@pytest.fixture(scope="module")
def model(spark, typical):
    rows = [("Shared under the Quillon Accord, second edition.", "quillon")] * 60 + [
        (None, None)
    ]
    labelled_df = table(spark, "text string, family string", rows)
    return train_license_model(
        spark.read.parquet(f"{typical}/documents.parquet"), labelled_df
    )


def families(model, text):
    return [notice["family"] for notice in model.notices(pa.array([text]))[0].as_py()]


def test_accuracy_on_held_out_examples(model, record_property):
    predictions = {text: next(iter(families(model, text)), None) for text in HELD_OUT}
    errors = {
        text: family for text, family in predictions.items() if family != HELD_OUT[text]
    }
    record_property("wrong", errors)
    assert len(errors) <= 2 and set(errors.values()) <= {None, "unknown"}, errors


def test_accuracy_on_unseen_text_and_licenses(model):
    background = [generate_text(60, seed) for seed in range(100)]
    texts, labels = zip(
        *generate_synthetic_examples(background, ["Orlo Source License"], 30, seed=9)
    )
    predictions = model.scores(*flat(pa.array(texts))).argmax(axis=1)
    num_correct = sum(
        model.classes[index] == label for index, label in zip(predictions, labels)
    )
    assert num_correct / len(labels) > 0.97


def test_detects_license_from_url(model):
    assert {
        text: ",".join(families(model, text)) for text in URL_NOTICES
    } == URL_NOTICES


def test_ignores_permits_and_unrelated_urls(model):
    assert [text for text in NON_LICENSE_TEXTS if families(model, text)] == []


def test_named_license_takes_precedence_over_all_rights_reserved(model):
    text = "(c) Example Ltd. All rights reserved. This file is under the MIT License."
    assert families(model, text) == ["mit"]


def test_labelled_rows_add_license_family(model):
    assert families(
        model, "It is shared under the Quillon Accord, second edition."
    ) == ["quillon"]


def test_spans_use_code_point_offsets_and_edge_cases_have_no_notices(spark, model):
    mit_notice = "Released under the MIT License."
    proprietary_notice = "All rights reserved."
    text = f"{generate_text(20_000, 1)} 🎵.\n{mit_notice}\r\n\né.\n{proprietary_notice}"
    scanned_df = scan_licenses(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (70, text)]), model
    )
    expected = [
        *((doc_id, []) for doc_id, _ in EDGE_CASE_DOCUMENTS),
        (70, ["mit", "proprietary"]),
    ]
    assert_rows(scanned_df.select("doc_id", "families"), expected)
    spans = rows_of(scanned_df.selectExpr("inline(notices)").select("start", "end"))
    assert [text[start:end] for start, end in spans] == [mit_notice, proprietary_notice]


def test_empty_corpus(spark):
    corpus = documents(spark, [])
    assert scan_licenses(corpus, train_license_model(corpus)).isEmpty()


def test_report_detects_licenses_without_false_positives(spark, typical):
    phrases = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU General Public License",
        "mit": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        (
            doc_id,
            ",".join(
                family for family, phrase in phrases.items() if phrase in (text or "")
            ),
        )
        for doc_id, text in read_documents(typical)
    ]
    assert_rows(
        queries.license_scan(spark, typical).select("doc_id", "families"), expected
    )
