"""Plain Python reference implementations of the operators."""

import re
from collections import Counter
from itertools import pairwise

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from meritatlas.llm.encoding import get_tokenizer_path
from meritatlas.llm.secret_scan import RULES
from tests.llm.support import split_words


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def plain_secrets(text):
    findings = []
    for rule_index, rule in enumerate(RULES):
        flags = re.ASCII | (re.IGNORECASE if rule.ignore_case else 0)
        matches = re.finditer(
            f"(?:{rule.lead})(?P<secret>{rule.secret})", text or "", flags
        )
        findings += [
            (match.start(), rule_index, match.end())
            for match in matches
            if len(match["secret"]) >= rule.min_bytes
        ]
    return [
        {"kind": RULES[rule_index].kind, "start": start, "end": end}
        for start, rule_index, end in sorted(findings)
    ]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def load(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def assert_sharded_in_curve_order(rows, num_shards):
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    shard_sizes = [
        sum(row["shard"] == shard for row in rows) for shard in range(num_shards)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 1 and [
        row["slot"] for row in rows
    ] == [slot for size in shard_sizes for slot in range(size)]
    assert all(
        row["curve_index"] <= next_row["curve_index"]
        for row, next_row in pairwise(rows)
    )
