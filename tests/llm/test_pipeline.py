"""End-to-end test of the pipeline against a stage-by-stage brute-force reference."""

from collections import defaultdict

import numpy as np
import pyarrow as pa

import corpus_pipeline
from gatecast.llm import queries
from gatecast.llm.entities import find_mentions
from tests.llm import brute_force
from tests.llm.texts import index_by_doc_id


def test_output_decodes_to_filtered_deduplicated_pseudonymized_documents(
    spark, corpus, corpus_folder, byte_library
):
    verdicts = index_by_doc_id(queries.quality_verdicts(spark, corpus_folder), "kept")
    filtered = {doc_id: text for doc_id, text in corpus.items() if verdicts[doc_id][0]}
    distinct = {
        keep_id: filtered[keep_id]
        for keep_id, _ in brute_force.copy_groups(filtered).values()
    }
    expected = {
        root: filtered[root]
        for _, root in brute_force.find_near_duplicate_clusters(distinct, 5).values()
    }
    assert len(corpus) > len(filtered) > len(distinct) > len(expected)

    token_ids = defaultdict(list)
    for row in sorted(corpus_pipeline.run(spark, corpus_folder).collect()):
        token_ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert token_ids.keys() == expected.keys()
    mentions = find_mentions(pa.array(expected.values()))
    assert any(mentions)
    for (doc_id, text), doc_mentions in zip(expected.items(), mentions, strict=True):
        decoded = byte_library.decode(token_ids[doc_id][:-1], skip_special_tokens=False)
        assert (decoded == text) == (not doc_mentions)
        assert not any(
            text[mention.start : mention.end] in decoded for mention in doc_mentions
        )
