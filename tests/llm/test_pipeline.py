"""The corpus pipeline, stage by stage, on a small corpus."""

from __future__ import annotations

import corpus_pipeline
from opinio.llm import simhash
from opinio.llm.common import stored
from opinio.sources.tables import read_table


def test_every_stage_takes_effect(spark, sf001):
    # The folder with 1,000 documents: a tenth of them has too few labels to learn what to reject.
    docs = read_table(spark, sf001, "documents")
    columns, kept = docs.columns, {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = kept[name] = stored(stage(spark, docs, sf001), name.replace(" ", "-"))
        assert docs.columns == columns or name == "tokens"
    rows = {name: table.collect() for name, table in kept.items()}
    ids = {name: {r.doc_id for r in own} for name, own in rows.items() if name != "tokens"}
    assert ids["quality"] < ids["documents"]

    # One document of each near-duplicate group stays: the one with the smallest id.
    groups = simhash.near_duplicates(kept["quality"]).select("component_id").distinct().collect()
    assert ids["near duplicates"] == {g.component_id for g in groups}

    # Redacting keeps every document, and changes texts only where the length says so.
    assert ids["personal data"] == ids["near duplicates"]
    assert all(r.n_chars == len(r.text or "") for r in rows["personal data"])

    # Mixing repeats documents at most three times and adds none.
    copies = [r.doc_id for r in rows["source mix"]]
    assert set(copies) <= ids["personal data"] and max(map(copies.count, set(copies))) in (2, 3)
    assert len(rows["tokens"]) == len(copies) and all(r.n_tokens == len(r.token_ids) for r in rows["tokens"])
