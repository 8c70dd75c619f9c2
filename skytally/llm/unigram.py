"""A word unigram model with additive smoothing, used as a language model baseline."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import Words
from skytally.llm.likelihood import MAX_BROADCAST_EVENTS, count_events, score_events

_END_TOKEN = 0


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN)
    return tokens, words.offsets + np.arange(len(words.offsets))


@dataclass(frozen=True)
class UnigramModel:
    """Unigram counts. Each text is tokenized into ASCII-lowercased words plus one end token."""

    counts: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def train(cls, docs: DataFrame) -> "UnigramModel":
        counts_df = count_events(docs, _tokenize)
        num_tokens, vocab_size = counts_df.agg(F.sum("n"), F.count("*")).first()
        return cls(counts_df, num_tokens or 0, vocab_size)

    def score(
        self,
        docs: DataFrame,
        smoothing: float = 0.1,
        max_broadcast: int = MAX_BROADCAST_EVENTS,
    ) -> DataFrame:
        """Score documents with ``score_events``. A null or empty text has only the end token."""
        smoothed_total = self.tokens + smoothing * (self.distinct + 1)

        def compute_log_probs(events_df: DataFrame) -> DataFrame:
            count = F.coalesce("n", F.lit(0))
            log10_p = F.log10((count + smoothing) / smoothed_total).alias("log10_p")
            joined_df = events_df.join(self.counts, "event", "left")
            return joined_df.select("event", log10_p, (count > 0).alias("known"))

        return score_events(
            docs, _tokenize, self.counts, compute_log_probs, max_broadcast
        )
