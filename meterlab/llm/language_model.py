"""Score documents with a hierarchical Pitman-Yor bigram language model, trained by Gibbs sampling.

Each context word has a Chinese restaurant process over the words that follow it. Each of its tables adds a customer
to one shared parent restaurant, whose own tables draw from a uniform distribution over the vocabulary plus
one unknown word (Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes", 2006).

The model is fully distributed. Documents are partitioned into *blocks*. Words and word pairs (bigrams) are each
hash-partitioned into *shards*, so even the most frequent word's restaurant is spread across all shards. Given each
restaurant's weight and the parent distribution, all pairs are independent, so a Gibbs sweep has two parallel steps:

1. Each pair shard resamples the table count of each of its pairs.
2. Each word shard aggregates those counts, resamples the parent's seating, and draws new weights for step 1.

Pairs seen once always have one table, so sweeps shuffle only *excess counts*: customers minus tables.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, distinct, mix64
from meterlab.llm.corpus import select_id_and_text, sort_block, assign_blocks
from meterlab.llm.parcels import (
    MESSAGE_SCHEMA,
    Topic,
    filter_by_topic,
    map_messages_by_target,
    map_each_message,
    store_messages,
)
from meterlab.llm.seating import sample_table_counts
from meterlab.llm.words import hash_words
from meterlab.llm.workspace import Workspace
from meterlab.storage.scratch import materialize


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters: the prior shared by all restaurants, and the number of burn-in sweeps and samples to average."""

    discount: float = 0.8
    strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.discount < 1
            and self.strength > 0
            and self.burn_in >= 0
            and self.samples > 0
        ):
            raise ValueError(
                "need a discount between 0 and 1, a positive strength and at least one sample"
            )


@dataclass(frozen=True)
class _Totals:
    """Global counts for one sweep: training tokens, distinct words, and the parent's customers and tables."""

    tokens: int
    words: int
    customers: int
    tables: int


# The hash of the end-of-text token, which is also the context of a text's first word.
_END_TOKEN = np.uint64(0)

# A word id packs its shard into the high 32 bits and its ``index`` within that shard into the low 32 bits.
_INDEX_BITS = 32

# Block state: its documents, and their tokens as word ids.
_DOCUMENTS = Topic("documents", doc_id="i8", has_id="?", training="?", tokens="i8")
_TOKENS = Topic("tokens", word="i8", training="?")
# Block-to-shard requests: a block's distinct words and pairs, with their training counts.
_WORD_HASHES = Topic("word_hashes", hash="u8", count="u4")
_WORD_REQUESTS = Topic("word_uses", index="u4", count="u4")
_PAIR_REQUESTS = Topic("pair_uses", context="i8", word="i8", count="u4")
# Shard state: total counts, the blocks that requested each pair, and the pairs to resample (those seen more than once).
_WORD_COUNTS = Topic("word_counts", count="i8")
_PAIR_COUNTS = Topic("pair_counts", count="i8")
_PAIR_REQUESTERS = Topic("pair_users", block="u4", step="i4")
_DISHES = Topic("dishes", context="u4", word="u4", customers="i8")
_DISH_WORDS = Topic("dish_words", word="i8")
# Shuffled each sweep: excess counts by context (``after``) and by predicted word (``eating``), and the weights sent back.
_PARTIAL_TABLE_COUNTS = Topic("sharers", index="u4", after="i8", eating="i8")
_WEIGHTS = Topic("weights", context="f4", word="f4")
# Sampler state after a sweep. The sweep number is stored as the sender.
_PAIR_SEATING = Topic("pair_seating", tables="i8")
_WORD_SEATING = Topic("word_seating", after="i8", eating="i8", parent_tables="i8")
_TOTALS = Topic("totals", tokens="i8", words="i8", customers="i8", tables="i8")
# Shard-to-block responses.
_WORD_IDS = Topic("word_ids", index="u4")
_PAIR_MODEL = Topic("pair_model", customers="i8", tables="i8")

_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
_SCORING_BATCH_SIZE = 1 << 16


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    model: PitmanYor = PitmanYor(),
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Train on the rows where ``training`` is true (all rows by default), and score every row.

    Each text is tokenized into its words plus one end token. The result has ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under an add-one unigram baseline), ``score`` (log10 probability, with each token's probability averaged
    over the Gibbs samples) and ``perplexity``. It does not depend on the partitioning of ``docs``.

    A null or empty text is a single end token, and long texts are not truncated. Rows where ``training`` is null
    are held out. Null ids and duplicate rows are trained on and scored like any others. With no training
    rows, the unknown word has probability 1. Other columns are ignored; an empty input gives an empty result.
    A task needs about 25 times ``block_bytes`` of memory; larger blocks reduce shuffle size.
    """
    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    blocks, shards = assign_blocks(
        select_id_and_text(docs, is_training.alias("training")), block_bytes
    )
    with Workspace(docs.sparkSession) as workspace:
        corpus = store_messages(workspace, _encode_corpus(blocks, shards))
        pair_requests = map_each_message(
            partial(_send_pairs, shards), filter_by_topic(corpus, _TOKENS)
        )
        counts = store_messages(
            workspace,
            map_messages_by_target(
                partial(_aggregate_shard_counts, model),
                pair_requests,
                filter_by_topic(corpus, _WORD_REQUESTS),
            ),
        )
        seatings, totals = _sample_seatings(workspace, counts, model)
        responses = map_messages_by_target(
            partial(_send_model_to_blocks, model),
            filter_by_topic(corpus, _WORD_REQUESTS),
            filter_by_topic(counts, _WORD_COUNTS, _PAIR_COUNTS, _PAIR_REQUESTERS),
            *(
                filter_by_topic(seating, _PAIR_SEATING, _WORD_SEATING)
                for seating in seatings
            ),
        )
        encoded_docs = filter_by_topic(corpus, _DOCUMENTS, _TOKENS)
        scores = materialize(
            map_messages_by_target(
                partial(_score_block, model, totals, shards),
                encoded_docs,
                responses,
                schema=_SCORE_SCHEMA,
            )
        )
    return scores.select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(totals[0].tokens).cast("long").alias("train_tokens"),
        *("base_score", "score"),
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _encode_corpus(blocks: DataFrame, shards: int) -> DataFrame:
    """Dictionary-encode the corpus, replacing each word with an id assigned by its shard."""

    def send_word_hashes(key: tuple, docs: pa.Table) -> pa.Table:
        hashes, _, counts, _ = _tokenize(docs)
        return _WORD_HASHES.pack(
            key[0].as_py(), hashes % shards, hash=hashes, count=counts
        )

    def assign_word_ids(shard: int, inbox: pa.Table) -> Iterator[pa.Table]:
        requests, senders = _WORD_HASHES.unpack(inbox)
        hashes, word_idx = distinct(requests["hash"])
        # Frequent words get small indices, which compress better.
        local_idx = np.argsort(
            np.argsort(
                -_sum_by(word_idx, requests["count"], len(hashes)), kind="stable"
            )
        )
        yield _WORD_IDS.pack(shard, senders, index=local_idx[word_idx])

    def encode_block(key: tuple, docs: pa.Table, inbox: pa.Table) -> pa.Table:
        block, docs = key[0].as_py(), sort_block(docs)
        hashes, tokens, counts, lengths = _tokenize(docs)
        word_shards = (hashes % shards).astype(np.int64)
        is_training = docs["training"].to_numpy()
        local_idx = _WORD_IDS.answers(inbox, word_shards)["index"]
        id_fields = {
            "doc_id": docs["doc_id"].fill_null(0).to_numpy(),
            "has_id": docs["doc_id"].is_valid().to_numpy(),
        }
        messages = [
            _DOCUMENTS.pack(
                block, block, **id_fields, training=is_training, tokens=lengths
            ),
            _TOKENS.pack(
                block,
                block,
                word=(word_shards << _INDEX_BITS | local_idx)[tokens],
                training=is_training.repeat(lengths),
            ),
            _WORD_REQUESTS.pack(block, word_shards, index=local_idx, count=counts),
        ]
        return pa.concat_tables(messages)

    word_ids = map_messages_by_target(
        assign_word_ids,
        blocks.groupBy("block").applyInArrow(send_word_hashes, MESSAGE_SCHEMA),
    )
    return (
        blocks.groupBy("block")
        .cogroup(word_ids.groupBy("target"))
        .applyInArrow(encode_block, MESSAGE_SCHEMA)
    )


def _tokenize(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct word hashes, each token's index into them, their training counts, and document lengths."""
    words, offsets = hash_words(docs["text"])
    hashes, tokens = distinct(np.insert(words, offsets[1:], _END_TOKEN))
    lengths = np.diff(offsets) + 1
    counts = np.bincount(
        tokens[docs["training"].to_numpy().repeat(lengths)], minlength=len(hashes)
    )
    return hashes, tokens, counts, lengths


def _sum_by(group_ids: np.ndarray, values: np.ndarray, min_length: int) -> np.ndarray:
    return np.bincount(group_ids, values, min_length).astype(np.int64)


def _distinct_pairs(
    tokens: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct word ids, each distinct pair's context and word indices, and each token's pair index."""
    word_ids, word_idx = distinct(tokens)
    # A block ends with an end token, which wraps around to become the context of its first word.
    pairs, token_to_pair = distinct(np.roll(word_idx, 1) * len(word_ids) + word_idx)
    return word_ids, *np.divmod(pairs, len(word_ids)), token_to_pair


def _pair_shards(context: np.ndarray, word: np.ndarray, shards: int) -> np.ndarray:
    return mix64(context.view(np.uint64) * GOLDEN_GAMMA + word.view(np.uint64)) % shards


def _send_pairs(shards: int, block: int, parcel: pa.Table) -> pa.Table:
    tokens = _TOKENS.records(parcel)
    word_ids, context, word, token_to_pair = _distinct_pairs(tokens["word"])
    counts = np.bincount(token_to_pair[tokens["training"]], minlength=len(word))
    context, word = word_ids[context], word_ids[word]
    return _PAIR_REQUESTS.pack(
        block,
        _pair_shards(context, word, shards),
        context=context,
        word=word,
        count=counts,
    )


def _aggregate_shard_counts(
    model: PitmanYor, shard: int, inbox: pa.Table
) -> Iterator[pa.Table]:
    """Sum a shard's word and pair counts across blocks. A pair seen *c* times starts with ``c ** discount`` tables."""
    word_requests = _WORD_REQUESTS.records(inbox)
    yield _WORD_COUNTS.pack(
        shard, shard, count=_sum_by(word_requests["index"], word_requests["count"], 0)
    )

    pair_requests, blocks = _PAIR_REQUESTS.unpack(inbox)
    contexts, pair_idx = distinct(pair_requests["context"])
    words, word_idx = distinct(pair_requests["word"])
    pairs, pair_idx = distinct(pair_idx * len(words) + word_idx)
    counts = _sum_by(pair_idx, pair_requests["count"], len(pairs))
    yield _PAIR_COUNTS.pack(shard, shard, count=counts)
    yield _PAIR_REQUESTERS.pack(
        shard, shard, block=blocks, step=np.diff(pair_idx, prepend=0)
    )

    context_idx, word_idx = np.divmod(pairs[counts > 1], len(words))
    word_ids, (context_idx, word_idx) = np.unique(
        [contexts[context_idx], words[word_idx]], return_inverse=True
    )
    repeated_pairs = {
        "context": context_idx,
        "word": word_idx,
        "customers": counts[counts > 1],
    }
    yield _DISHES.pack(shard, shard, **repeated_pairs)
    yield _DISH_WORDS.pack(shard, shard, word=word_ids)
    yield _send_table_counts(
        shard,
        word_ids,
        repeated_pairs,
        (repeated_pairs["customers"] ** model.discount).astype(np.int64),
    )


def _send_table_counts(
    shard: int,
    word_ids: np.ndarray,
    repeated_pairs: np.ndarray | dict,
    table_counts: np.ndarray,
) -> pa.Table:
    excess_counts = repeated_pairs["customers"] - table_counts
    context_excess, word_excess = (
        _sum_by(repeated_pairs[field], excess_counts, len(word_ids))
        for field in ("context", "word")
    )
    return _PARTIAL_TABLE_COUNTS.pack(
        shard,
        word_ids >> _INDEX_BITS,
        index=word_ids.astype(np.uint32),
        after=context_excess,
        eating=word_excess,
    )


def _sample_seatings(
    workspace: Workspace, counts: DataFrame, model: PitmanYor
) -> tuple[list[DataFrame], list[_Totals]]:
    """Run the Gibbs sampler, materializing each sweep, and return the post-burn-in seatings with their totals."""
    word_counts = filter_by_topic(counts, _WORD_COUNTS)
    repeated_pairs = filter_by_topic(counts, _DISHES, _DISH_WORDS)
    seatings = []
    totals = []
    excess_counts = filter_by_topic(counts, _PARTIAL_TABLE_COUNTS)
    prev_totals = None
    for sweep in range(model.burn_in + model.samples + 1):
        if sweep:
            excess_counts = map_messages_by_target(
                partial(_resample_pair_seating, model, prev_totals, sweep),
                repeated_pairs,
                filter_by_topic(seatings[-1], _WEIGHTS),
            )
        seating = store_messages(
            workspace,
            map_messages_by_target(
                partial(_resample_parent_seating, model, prev_totals, sweep),
                word_counts,
                excess_counts,
            ),
        )
        if 0 < sweep <= model.burn_in + 1:
            workspace.discard(seatings[-1])
        prev_totals = _sum_totals(seating)
        seatings.append(seating)
        totals.append(prev_totals)
    return seatings[-model.samples :], totals[-model.samples :]


def _sum_totals(seating: DataFrame) -> _Totals:
    field_names = _TOTALS.dtype.names

    def decode_totals(_: int, parcel: pa.Table) -> pa.Table:
        record = _TOTALS.records(parcel)
        return pa.table({name: record[name] for name in field_names})

    shard_totals = map_each_message(
        decode_totals,
        filter_by_topic(seating, _TOTALS),
        ", ".join(f"{name} long" for name in field_names),
    )
    return _Totals(*(total or 0 for total in shard_totals.groupBy().sum().first()))


def _resample_pair_seating(
    model: PitmanYor, last: _Totals, sweep: int, shard: int, inbox: pa.Table
) -> Iterator[pa.Table]:
    repeated_pairs = _DISHES.records(inbox)
    word_ids = _DISH_WORDS.records(inbox)["word"]
    weights = _WEIGHTS.records(inbox)
    parent_probs = weights["word"].astype(np.float64) / (
        model.strength + last.customers
    )
    rates = (
        model.discount
        * weights["context"][repeated_pairs["context"]]
        * parent_probs[repeated_pairs["word"]]
    )
    rng = np.random.default_rng([model.seed, sweep, shard, 0])
    table_counts = sample_table_counts(
        repeated_pairs["customers"], rates, model.discount, rng
    )
    yield _PAIR_SEATING.pack(sweep, shard, tables=table_counts)
    yield _send_table_counts(shard, word_ids, repeated_pairs, table_counts)


def _resample_parent_seating(
    model: PitmanYor, last: _Totals | None, sweep: int, shard: int, inbox: pa.Table
) -> Iterator[pa.Table]:
    """Resample a shard's parent table counts (initially one per word) and draw the weights for the next sweep.

    A restaurant with *T* tables draws its weight from Gamma(strength / discount + T). A word's weight is a gamma
    draw for its occupied tables in the parent, plus its expected share of the unoccupied tables' mass.
    """
    counts, (excess_counts, senders) = _WORD_COUNTS.records(inbox)[
        "count"
    ], _PARTIAL_TABLE_COUNTS.unpack(inbox)
    context_excess, word_excess = (
        _sum_by(excess_counts["index"], excess_counts[field], len(counts))
        for field in ("after", "eating")
    )
    customer_counts = counts - word_excess
    prior_shape = model.strength / model.discount
    rng = np.random.default_rng([model.seed, sweep, shard, 1])
    table_counts = np.minimum(customer_counts, 1)
    rate = model.discount
    if last:
        # Use the same seed on every shard so that they all draw the same parent weight.
        rate *= np.random.default_rng([model.seed, sweep, 0, 2]).gamma(
            prior_shape + last.tables
        ) / (last.words + 1)
        table_counts = sample_table_counts(
            customer_counts, np.full(len(counts), rate), model.discount, rng
        )
    context_weights = rng.gamma(prior_shape + counts - context_excess)[
        excess_counts["index"]
    ]
    word_weights = (rng.gamma(customer_counts - model.discount * table_counts) + rate)[
        excess_counts["index"]
    ]
    per_word_counts = {
        "tokens": counts,
        "words": counts > 0,
        "customers": customer_counts,
        "tables": table_counts,
    }
    yield _WEIGHTS.pack(shard, senders, context=context_weights, word=word_weights)
    yield _WORD_SEATING.pack(
        sweep,
        shard,
        after=context_excess,
        eating=word_excess,
        parent_tables=table_counts,
    )
    yield _PAIR_SEATING.pack(
        sweep, shard, tables=_PAIR_SEATING.records(inbox)["tables"]
    )
    yield _TOTALS.pack(
        sweep,
        shard,
        **{name: values.sum(keepdims=True) for name, values in per_word_counts.items()},
    )


def _build_word_model_topic(model: PitmanYor) -> Topic:
    """Build the topic that carries a word's count and its ``_WORD_SEATING`` fields for every sample."""
    return Topic(
        "word_model",
        count="i8",
        **dict.fromkeys(_WORD_SEATING.dtype.names, ("i8", (model.samples,))),
    )


def _send_model_to_blocks(
    model: PitmanYor, shard: int, inbox: pa.Table
) -> Iterator[pa.Table]:
    """Send each block the counts and sampled seatings of the words and pairs it requested, ordered by id."""
    counts, (requests, blocks) = _WORD_COUNTS.records(inbox)[
        "count"
    ], _WORD_REQUESTS.unpack(inbox)
    order = np.argsort(requests["index"])
    local_idx = requests["index"][order]
    seating = _WORD_SEATING.records(inbox).reshape(model.samples, len(counts))
    samples = {name: seating[name].T[local_idx] for name in _WORD_SEATING.dtype.names}
    yield _build_word_model_topic(model).pack(
        shard, blocks[order], count=counts[local_idx], **samples
    )

    pair_counts = _PAIR_COUNTS.records(inbox)["count"]
    requesters = _PAIR_REQUESTERS.records(inbox)
    table_counts = pair_counts * model.samples
    resampled_idx = np.flatnonzero(pair_counts > 1)
    table_counts[resampled_idx] = (
        _PAIR_SEATING.records(inbox)["tables"]
        .reshape(model.samples, len(resampled_idx))
        .sum(axis=0)
    )
    pair_idx = np.cumsum(requesters["step"])
    yield _PAIR_MODEL.pack(
        shard,
        requesters["block"],
        customers=pair_counts[pair_idx],
        tables=table_counts[pair_idx],
    )


def _score_block(
    model: PitmanYor, totals: list[_Totals], shards: int, _: int, inbox: pa.Table
) -> Iterator[pa.Table]:
    docs = _DOCUMENTS.records(inbox)
    word_ids, context_idx, word_idx, token_to_pair = _distinct_pairs(
        _TOKENS.records(inbox)["word"]
    )
    pair_stats = _PAIR_MODEL.answers(
        inbox, _pair_shards(word_ids[context_idx], word_ids[word_idx], shards)
    )
    word_stats = _build_word_model_topic(model).records(inbox)
    discount = model.discount
    strength = model.strength
    counts = word_stats["count"]

    # Per word and sample: the parent's predictive probability, and the word's backoff weight as a context.
    base_mass = np.array(
        [(strength + discount * total.tables) / (total.words + 1) for total in totals]
    )
    parent_probs = (
        counts[:, None]
        - word_stats["eating"]
        - discount * word_stats["parent_tables"]
        + base_mass
    )
    parent_probs /= [strength + total.customers for total in totals]
    backoff = strength + discount * (counts[:, None] - word_stats["after"])

    mass = pair_stats["customers"] - discount * pair_stats["tables"] / model.samples
    for start in range(0, len(mass), _SCORING_BATCH_SIZE):
        batch = slice(start, start + _SCORING_BATCH_SIZE)
        mass[batch] += (
            np.einsum(
                "ps,ps->p", backoff[context_idx[batch]], parent_probs[word_idx[batch]]
            )
            / model.samples
        )
    unigram_log_probs = np.log10(
        (counts + 1) / (totals[0].tokens + totals[0].words + 1)
    )

    def sum_by_document(pair_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            pair_values[token_to_pair], lengths_to_offsets(docs["tokens"])[:-1]
        )

    yield pa.table(
        {
            "doc_id": pa.array(docs["doc_id"].copy(), mask=~docs["has_id"]),
            "held_out": ~docs["training"],
            "n_tokens": docs["tokens"].copy(),
            "n_known": sum_by_document(np.minimum(counts, 1)[word_idx]),
            "base_score": sum_by_document(unigram_log_probs[word_idx]),
            "score": sum_by_document(np.log10(mass / (strength + counts)[context_idx])),
        }
    )
