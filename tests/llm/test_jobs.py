"""The corpus jobs on small folders, column by column."""

import hashlib

from corpus_tables import ODD, documents
from test_personal_data import TEXTS, by_plain_search

from fleet_health.llm.jobs import document_languages, personal_data


def written(df, folder, name):
    df.write.parquet(str(folder / f"{name}.parquet"))


def test_personal_data_counts_match_a_plain_search(spark, tmp_path):
    rows = [*ODD, *enumerate(TEXTS, 10), (20, "a@b.example c@d.example 4111 1111 1111 1111 +1 (555) 010-9999 1.2.3.4"), (21, None)]
    written(documents(spark, rows), tmp_path, "documents")
    found = {r.doc_id: r for r in personal_data(spark, str(tmp_path)).collect()}
    assert set(found) == {doc_id for doc_id, _ in rows}
    for doc_id, text in rows:
        spans, r = by_plain_search(text or ""), found[doc_id]
        kinds = [kind for kind, _, _ in spans]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_a_language_without_letters_is_never_chosen(spark, tmp_path):
    rows = [(i, "the quick brown fox", "en") for i in range(20)] + [(20 + i, "12 ½ ²", "signs") for i in range(20)]
    written(documents(spark, rows), tmp_path, "documents")
    found = {r.doc_id: (r.lang_pred, r.score) for r in document_languages(spark, str(tmp_path)).collect()}
    assert all(found[i][0] == "en" for i in range(20)) and all(found[20 + i] == ("und", 0.0) for i in range(20))
