"""Configuration for the standard training corpus."""

from dataclasses import replace

from pyspark.sql import DataFrame

from market_series.llm import mixing, packing, tokenizing, toxicity

# Selects the documents whose labels are held out for evaluating the toxicity model.
IS_HELD_OUT_SQL = "crc32(string(doc_id)) % 3 = 1"

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Source ids in each domain.
DOMAINS = {"web": range(0, 10), "news": range(10, 16), "books": range(16, 20)}

MIXTURE = mixing.MixtureConfig(
    domain_of={
        f"src{n}": domain for domain, source_ids in DOMAINS.items() for n in source_ids
    },
    domain_weights={"web": 0.5, "news": 0.3, "books": 0.2, mixing.UNKNOWN: 0.1},
    lang_weights={"en": 4.0},
    max_epochs=3,
    seed=42,
)
# Same weights, but each document is sampled at most once.
SINGLE_EPOCH_MIXTURE = replace(MIXTURE, corpus_share=0.8, max_epochs=1)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity model, excluding the held-out labels."""
    return toxicity.fit(docs, labels.filter(f"NOT ({IS_HELD_OUT_SQL})"))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode documents with the standard tokenizer and split into checksummed pieces for packing."""
    tokenizer = tokenizing.read_tokenizer(TOKENIZER_FILE, tokenizer_dir)
    pieces = packing.tokenize_and_split(
        docs, tokenizer, END_OF_DOCUMENT_ID, encoder_type=tokenizing.WordEncoder
    )
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )
