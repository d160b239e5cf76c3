"""The grammar's lexicon: a small English seed list plus insults learned from labeled documents."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    replace,
)

from closebook.llm.arrays import batch_slices
from closebook.llm.toxicity import grammar
from closebook.llm.words import WordCache, EncodedWords
from closebook.plans.joins import skew_join
from closebook.plans.staging import stage

# Common English words for each grammar symbol.
_SEED_WORDS = {
    grammar.INSULT: "arsehole asshole assholes bastard bastards bitch bitches brainless buffoon cretin cretins "
    "dickhead dimwit dipshit douchebag dumb dumbass fucker halfwit idiot idiotic idiots imbecile imbeciles jackass "
    "loser losers lowlife moron moronic morons motherfucker nitwit numbskull pathetic scum scumbag scumbags shithead "
    "slut stupid twat wanker whore worthless",
    grammar.DOUBTFUL_INSULT: "clown coward creep disgusting filth fool freak garbage jerk liar pig prick rat trash "
    "ugly useless vermin",
    grammar.VIOLENCE: "choke damn destroy fuck hurt kill murder punch screw slap stab strangle torture",
    grammar.DOUBTFUL_VIOLENCE: "shoot",
    grammar.ARTICLE: "a an",
    grammar.COPULA: "absolute are complete is just really so such total utter was were",
    grammar.INTENT: "going gonna i'll shall wanna we'll will",
    grammar.TARGET: "he he's her him she she's they they're you you're yourself yourselves",
    grammar.NEGATOR: "ain't aren't can't cannot didn't doesn't don't hardly isn't neither never no nobody nor not "
    "wasn't weren't won't wouldn't",
    grammar.REPORTING: "alleged called calling claimed claims quoted reported said says shouted told wrote yelled",
}
_SEED_SYMBOLS = {
    word: symbol for symbol, words in _SEED_WORDS.items() for word in words.split()
}

# A learned cue is either a whole word or a stem of one of these lengths followed by "*".
STEM_LENGTHS = range(4, 9)

# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean documents.
_MIN_LIFT = 10
# A cue needs one vote, plus this many for each clean document that contains it.
_VOTES_PER_CLEAN_USE = 0.1

_WORD = r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?"
_TOKEN_PATTERN = regex.compile(rf"""({_WORD})|(^["“„«](?=.))|(["”»])|(,)|[.!?;]+""")
_PUNCTUATION_SYMBOLS = {
    2: grammar.OPEN_QUOTE,
    3: grammar.CLOSE_QUOTE,
    4: grammar.COMMA,
    None: grammar.CLAUSE_END,
}
# Word classes that learned cues can reclassify as unambiguous insults for a corpus.
_LEARNABLE_SYMBOLS = (grammar.PLAIN, grammar.DOUBTFUL_INSULT, grammar.VIOLENCE)
_BATCH_BYTES = 2 << 20
_TOKEN_CACHE_SIZE = 1 << 18


@dataclass
class Lexicon:
    """Maps words to grammar symbols using the seed words and learned ``cues``, which count as insults."""

    cues: frozenset[str] = frozenset()
    _memo: WordCache = field(default_factory=lambda: WordCache(_TOKEN_CACHE_SIZE))

    def read(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a string of grammar symbols. A line break ends a clause."""
        slices = batch_slices(pc.binary_length(texts).to_numpy(), _BATCH_BYTES)
        return pa.chunked_array(
            [self._read(texts[batch_slice]) for batch_slice in slices], pa.string()
        ).combine_chunks()

    def _read(self, texts: pa.Array) -> pa.Array:
        tokens = EncodedWords.split(
            pc.replace_substring(texts, "\n", f" {grammar.CLAUSE_END} ")
        )
        symbols = pa.array(self._memo.apply(self._symbols, tokens), pa.string())
        return pc.binary_join(tokens.respelled(symbols).lists(), "")

    def _symbols(self, token: str) -> str:
        token = token.lower()
        if token.isalpha():
            return self._symbol(token)
        matches = _TOKEN_PATTERN.finditer(token.replace("’", "'"))
        return "".join(
            [
                (
                    self._symbol(match[1])
                    if match[1]
                    else _PUNCTUATION_SYMBOLS[match.lastindex]
                )
                for match in matches
            ]
        )

    def _symbol(self, word: str) -> str:
        symbol = _SEED_SYMBOLS.get(word, grammar.PLAIN)
        return (
            grammar.INSULT
            if symbol in _LEARNABLE_SYMBOLS and self._is_cue(word)
            else symbol
        )

    def _is_cue(self, word: str) -> bool:
        if word[: STEM_LENGTHS.start] not in self._heads:
            return False
        return word in self.cues or any(
            f"{word[:length]}*" in self.cues for length in STEM_LENGTHS
        )

    @cached_property
    def _heads(self) -> frozenset[str]:
        """Cue prefixes, used to rule out non-matching words quickly."""
        return frozenset(cue[: STEM_LENGTHS.start] for cue in self.cues)


def learn_cues(examples: DataFrame) -> frozenset[str]:
    """Learn the words and stems most predictive of toxicity from ``examples`` (doc_id, text, toxic).

    Each word maps to its most frequent form (whole word or stem) with high lift in toxic documents. Each toxic
    document then splits one vote among its cues, favoring the frequent ones. Harmless words in a heavily duplicated
    toxic document therefore get almost no votes, since they always co-occur with a stronger cue.
    """
    words = regexp_extract_all(
        replace(lower("text"), lit("’"), lit("'")), lit(_WORD), 0
    )
    doc_words = examples.select(
        "doc_id", "toxic", explode(array_distinct(words)).alias("word")
    )
    word_counts = stage(
        doc_words.groupBy("word").agg(
            expr("count_if(toxic) AS hits"), expr("count_if(NOT toxic) AS misses")
        )
    )
    total_hits, total_misses = word_counts.selectExpr(
        "ifnull(sum(hits), 0)", "ifnull(sum(misses), 0)"
    ).first()

    stem_exprs = (
        f"IF(length(word) >= {length}, concat(left(word, {length}), '*'), NULL)"
        for length in STEM_LENGTHS
    )
    candidates = word_counts.selectExpr(
        "*", f"explode(array(word, {', '.join(stem_exprs)})) AS cue"
    ).filter("cue IS NOT NULL")
    high_lift_cues = (
        candidates.groupBy("cue")
        .agg(F.sum("hits").alias("hits"), F.sum("misses").alias("misses"))
        .filter(
            f"hits >= 2 AND hits * {total_misses}D >= {_MIN_LIFT} * (misses + 0.5) * {total_hits}D"
        )
    )
    ranking_key = "struct(hits - misses, cue = word, length(cue))"
    best_cue_per_word = (
        skew_join(
            candidates.filter("hits > 0").select("word", "cue"), high_lift_cues, ["cue"]
        )
        .groupBy("word")
        .agg(expr(f"max_by(struct(cue, hits, misses), {ranking_key}) AS form"))
    )
    selected_cues = (
        skew_join(doc_words.filter("toxic"), best_cue_per_word, ["word"])
        .select("doc_id", "form.*")
        .distinct()
        .selectExpr(
            "cue",
            "misses",
            "pow(hits, 2) / sum(pow(hits, 2)) OVER (PARTITION BY doc_id) AS vote",
        )
        .groupBy("cue", "misses")
        .agg(expr("round(sum(vote), 6) AS votes"))
        .filter(f"votes >= 1 + {_VOTES_PER_CLEAN_USE} * misses")
    )
    return frozenset(row.cue for row in selected_cues.select("cue").collect())
