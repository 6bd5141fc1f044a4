from clickodds.llm.cli import main
from clickodds.llm.token_files import read_token_files
from clickodds.llm.tokenizer import vocabulary_path
from tests.support import data_dir, read_published, rows


def test_jobs_chain_from_pages_to_sequences_and_token_files(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    tokenizer_args = (
        f"--vocabulary {vocabulary_path('byte_bpe_50k.json')} --end-id 50256"
    )

    def run_job(command, input_path):
        output_path = f"{tmp_path}/{command.split()[0]}"
        main([*command.split(), "--input", input_path, "--output", output_path])
        return f"{output_path}/latest/rows"

    input_path = f"{input_dir}/pages.parquet"
    for command in (
        "extract",
        "dedup-lines",
        "dedup-documents",
        f"decontaminate --benchmark {input_dir}/benchmark.parquet",
        "dedup-passages --words 20",
    ):
        input_path = run_job(command, input_path)
    for command in (
        f"pack {tokenizer_args} --tokens 128",
        f"tokenize {tokenizer_args}",
    ):
        run_job(command, input_path)

    tokens_df = read_token_files(spark, f"{tmp_path}/tokenize/v000001/tokens")
    token_counts = dict(rows(tokens_df, "doc_id", "n_tokens"))
    sequences = rows(
        read_published(spark, f"{tmp_path}/pack", "rows"), "doc_ids", "ids"
    )
    assert {
        doc_id for doc_ids, _ in sequences for doc_id in doc_ids
    } == token_counts.keys()
    assert sum(len(ids) for _, ids in sequences) == 4 * sum(token_counts.values()) > 0
