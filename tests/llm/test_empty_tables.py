import pytest

from tests.llm.corpus import write_corpus
from wardstar.llm import queries

SCHEMAS = {
    queries.language_id: "held_out:boolean,lang_pred:string,score:double",
    queries.secret_report: (
        "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string"
    ),
    queries.quality_rules: (
        "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean"
    ),
    queries.benchmark_leaks: "contaminated:boolean,n_items:bigint,coverage:double",
    queries.piece_round_trip: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.repeated_passages: "has_repeats:boolean,n_repeated_words:bigint,n_removed_words:bigint",
    queries.repeated_lines: "n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.near_duplicate_classes: "class_id:bigint,n_links:bigint",
    queries.personal_data_report: (
        "n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string"
    ),
    queries.license_report: (
        "n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,"
        "labels:string,score:double"
    ),
}


@pytest.mark.parametrize("query", SCHEMAS, ids=lambda query: query.__name__)
def test_empty_corpus_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, write_corpus(tmp_path, []))
    assert result_df.collect() == []
    assert result_df.schema.simpleString().startswith(
        f"struct<doc_id:bigint,{SCHEMAS[query]}"
    )
