import hashlib
import re
from collections import defaultdict

from rebill.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups


def test_groups_equal_those_of_a_plain_scan(docs):
    rows = docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", "", row.text or "")].append((-len(row.text or ""), row.doc_id))
    want = {
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items()
        for _, doc_id in group
    }
    assert set(map(tuple, exact_duplicate_groups(docs).collect())) == want


def test_drop_keeps_one_row_of_each_group(spark, docs):
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [re.sub(r"[\x20\x09-\x0D]+", "", r.text or "") for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({re.sub(r"[\x20\x09-\x0D]+", "", r.text or "") for r in docs.collect()})
    repeated = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "doc_id long, text string")
    assert sorted(r.text for r in drop_exact_duplicates(repeated).collect()) == ["a", "b", "c"]


def test_empty_table(no_docs):
    assert exact_duplicate_groups(no_docs).count() == 0
    assert drop_exact_duplicates(no_docs).count() == 0


def test_no_text_is_lost_under_a_shared_id(spark):
    a, c = "seven small birds watch the river", "a tall green tree grows near the old mill"
    rows = spark.createDataFrame([(3, a), (5, a), (3, c), (1, c)], "doc_id long, text string")
    assert sorted(tuple(r) for r in drop_exact_duplicates(rows).collect()) == [(1, c), (3, a)]
