"""Word hashes, rule counts and license spans against plain Python; all texts are made up for the test."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from mercato.llm import host_rules, licenses
from mercato.llm import text as tx

ODD = [None, "", "  \n\t ", "a", "Ünder the MIT License", "x" * 5000, "a b c d e f g h " * 3 + "\nrow one\nrow one\n\nrow  one", "é è #$ <b>|", "KK İ"]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("piece", [7, 1 << 20])
def test_words_have_equal_hashes_only_if_equal(monkeypatch, piece):
    monkeypatch.setattr(tx, "PIECE", piece)
    texts = pa.array(ODD * 2)
    found = tx.words(texts.slice(1), tx.SPACED, tx.FOLDED)
    plain = [_words(t) for t in (ODD * 2)[1:]]
    assert np.diff(found.bounds).tolist() == [len(w) for w in plain]
    fold = [w.encode().lower() for words in plain for w in words]
    pairs = set(zip(fold, found.code.tolist(), strict=True))
    assert len(pairs) == len(set(fold)) == len(set(found.code.tolist()))


def test_rule_counts_equal_plain_python():
    def expected(text):
        text = text or ""
        words, lines, seen, again = _words(text), [x for x in text.split("\n") if _words(x)], set(), 0
        for line in lines:
            again += line in seen
            seen.add(line)
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        covered = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(8)}
        return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), again, len(covered)]

    assert np.stack(host_rules.count(pa.array(ODD)), 1).tolist() == [expected(t) for t in ODD]


def test_hosts_with_mostly_failing_documents_are_dropped(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good, "good", 1) for i in range(60)] + [(i, "too short", "bad", 1) for i in range(100, 160)] + [(7, good, "bad", 1), (8, good, None, 1), (8, None, None, 1)]
    found = host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")).collect()
    assert len(found) == len(rows)
    assert {(r.source, r.host_kept) for r in found} == {("good", True), ("bad", False), (None, True)}
    empty = host_rules.judge(spark.createDataFrame([], "doc_id long, text string, source string"))
    assert empty.count() == 0


def test_license_phrases_and_changed_statements(spark):
    statement = next(s for s in licenses.STATEMENTS if s.startswith("permission")).split()
    changed = " ".join(statement[:10] + ["really"] + statement[10:20] + statement[21:])
    texts = [*ODD, "Apache License, Version 2.0 ... under the MIT license, cc-by-nc", changed, "apache license version", "under the MIT License " * 3]
    rows = [(i % 11, t) for i, t in enumerate(texts)] + [(0, None)]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)

    def expected(i, text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(j, label) for p, label in licenses.PHRASES.items() for j in range(len(words)) if words[j : j + len(p.split())] == p.split()]
        places = [j for j, _ in at]
        return (i, len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at})))

    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(((r.doc_id, r.n_words, r.n_phrases, r.first_word, r.last_word, r.phrase_labels) for r in found), key=key) == sorted((expected(*r) for r in rows), key=key)
    assert [r.labels for r in found if r.n_words == len(changed.split())] == ["mit"]


def test_repeated_short_statements_are_all_found(spark):
    rows = [(1, "All rights reserved. " * 6), (2, "all rights are reserved")]
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].labels == "all-rights-reserved" and [s["first"] for s in found[1].spans] == [0, 3, 6, 9, 12, 15]
    assert found[2].labels == ""


def test_license_statements_by_their_words(spark):
    expected = {
        "Licensed under the Apache Software License, Version 2.0": "apache-2",
        "Licensed under the Apache License, Version 1.1": "",
        "This work is licensed under the GNU General Public License version 2": "",
        "This work is licensed under the GNU General Public Licence version 3": "gpl-3",
        "This work is licensed under the GNU Lesser General Public License version 3": "",
        "released under an MIT license": "mit",
        "released under the BSD license": "",
        "licensed under CC BY-SA 4.0": "",
        "no rights reserved": "",
    }
    # Each statement with any one inner word changed that does not decide.
    deciding = {w for phrase in licenses.DECIDING for w in phrase.split()}
    for statement, label in licenses.STATEMENTS.items():
        words = statement.split()
        for i in range(1, len(words) - 1):
            if words[i] not in deciding:
                expected[" ".join([*words[:i], "changed", *words[i + 1 :]])] = label
    texts = list(expected)
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), phrases={"no such phrase": "none"}).collect()
    assert {texts[r.doc_id]: r.labels for r in found} == expected
