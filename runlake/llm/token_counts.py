"""Token counts under a unigram vocabulary, with the words of a batch scored in one trie.

A word's best segmentation is found from left to right, so words with a common beginning share
its scores. The distinct words of a batch are inserted in a trie; the score and the token count
of each prefix are computed once, at its node, and a word's count is read at its last node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: Words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 2_000_000
WORD_START = "▁"


def vocabulary(model: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a SentencePiece model file.

    Models whose scores are merge ranks state no probabilities; theirs follow Zipf's law, the
    piece of rank r weighing 1 / (r + 10). Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=model)
    plain = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
    scores = {sp.id_to_piece(i): sp.get_score(i) for i in plain}
    if min(scores.values(), default=0) > -100:
        return scores
    ranked = sorted(scores, key=lambda p: (-scores[p], p))
    total = math.log(sum(1 / (r + 10) for r in range(len(ranked))))
    return {p: -math.log(r + 10) - total for r, p in enumerate(ranked)}


def count_in_trie(words: list[str], pieces: dict[str, float], longest: int) -> dict[str, int]:
    """Tokens in the best segmentation of each of the distinct ``words``.

    Sorted words visit the trie depth first, so only the nodes of the current branch are held:
    ``best`` and ``count`` have the score and the tokens of each prefix of the current word. A
    character outside the vocabulary costs a token for each of its UTF-8 bytes. Of equal scores
    the segmentation with fewer tokens wins.
    """
    floor = min(pieces.values(), default=0.0) - 10
    get, best, count, last, out = pieces.get, [0.0], [0], "", {}
    for word in sorted(words):
        shared, most = 0, min(len(word), len(last))
        while shared < most and word[shared] == last[shared]:
            shared += 1
        del best[shared + 1 :], count[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            n_bytes = len(word[end - 1].encode("utf-8", "surrogatepass"))
            top, tokens = best[end - 1] + floor * n_bytes, count[end - 1] + n_bytes
            for start in range(max(0, end - longest), end):
                score = get(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or score == top and count[start] + 1 < tokens:
                        top, tokens = score, count[start] + 1
            best.append(top)
            count.append(tokens)
        out[word], last = count[-1], word
    return out


def token_counts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row; 0 for a null or blank text.

    Words are separated by white space and each starts with the vocabulary's word mark.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = shared.value
        longest = max(map(len, scores), default=1)
        known: dict[str, int] = {}
        for batch in batches:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            texts = [(text or "").split() for text in batch["text"]]
            new = {word for words in texts for word in words}.difference(known)
            found = count_in_trie([WORD_START + word for word in new], scores, longest)
            known.update({word[1:]: n for word, n in found.items()})
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "n_words": [len(words) for words in texts],
                    "n_tokens": [sum(map(known.__getitem__, words)) for words in texts],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n_words long, n_tokens long")
