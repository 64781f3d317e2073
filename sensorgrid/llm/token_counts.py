"""Token counting with vectorized BPE: each merge step is applied to all pre-tokens in a batch at once."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.arrays import RaggedArray, leftmost_pair_mask, run_start_mask
from sensorgrid.llm.encoding import Encoder, byte_symbols, read_tokenizer_json
from sensorgrid.llm.frames import WorkerSingleton, text_or_empty, map_text_batches


class VectorizedBpeMerger:
    """Apply byte-pair merges to a batch of sequences stored in a single ragged array."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocab = model["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._base = max(vocab.values()) + 1
        self._byte_ids = np.array(
            [vocab[symbol] for symbol in byte_symbols()], np.int64
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        ranks = {
            vocab[left] * self._base + vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = pd.Index(list(ranks), dtype=np.int64)
        self._never = len(merges)
        # Unknown pairs get index -1, which selects the trailing "never merge" sentinel rank.
        self._ranks = np.array([*ranks.values(), self._never], np.int32)

    def _rank_at_each_symbol(
        self, symbols: np.ndarray, seq_starts: np.ndarray
    ) -> np.ndarray:
        ranks = self._ranks[
            self._pairs.get_indexer(symbols * self._base + np.roll(symbols, -1))
        ]
        ranks[seq_starts - 1] = self._never
        return ranks

    def __call__(self, pre_tokens: RaggedArray) -> RaggedArray:
        """Return the token ids of each sequence after all merges.

        In each iteration, every sequence merges all occurrences of its lowest-rank pair. Sequences with no
        mergeable pair are removed from the working array.
        """
        symbols = self._byte_ids[pre_tokens.values]
        seq_ids = pre_tokens.owners()
        finished = [(symbols[:0], seq_ids[:0])]
        while len(symbols):
            seq_starts = np.flatnonzero(run_start_mask(seq_ids))
            ranks = self._rank_at_each_symbol(symbols, seq_starts)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, seq_starts),
                np.diff(seq_starts, append=len(symbols)),
            )
            active = min_ranks < self._never
            finished.append((symbols[~active], seq_ids[~active]))
            merge_positions = np.flatnonzero(active & (ranks == min_ranks))
            merge_positions = merge_positions[leftmost_pair_mask(merge_positions)]
            symbols[merge_positions] = self._merged_ids[ranks[merge_positions]]
            active[merge_positions + 1] = False
            symbols = symbols[active]
            seq_ids = seq_ids[active]
        symbols, seq_ids = map(np.concatenate, zip(*finished))
        token_ids = symbols[np.argsort(seq_ids, kind="stable")].astype(np.uint32)
        return RaggedArray.of_lengths(
            token_ids, np.bincount(seq_ids, minlength=pre_tokens.size)
        )


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``, in one pass without a shuffle.

    ``tokenizer`` is the path to a byte-level BPE file. No special tokens are added, and a special token in the text
    counts as one token. Null or empty text has 0 bytes and 0 tokens, and long text is never truncated. Duplicate rows
    and null ids are preserved, empty input returns no rows, and other columns are ignored.
    """
    encoder = WorkerSingleton(
        docs.sparkSession, Encoder, read_tokenizer_json(tokenizer), VectorizedBpeMerger
    )
    n_tokens = map_text_batches(
        F.col("text"), lambda texts: pa.array(encoder.value.count(texts)), "long"
    )
    n_bytes = F.octet_length(text_or_empty(F.col("text"))).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
