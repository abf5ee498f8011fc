"""Plain Python reference implementations for checking the operators on small inputs."""

import hashlib
import os
import re
import struct
import unicodedata
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import xxhash
from tokenizers import Tokenizer

Texts = dict[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def windows(items: list | bytes, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def without_repeated_passages(
    texts: Texts, width: int
) -> dict[int, tuple[int, int, str]]:
    """Return (word count, removed word count, remaining text) for each document."""
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    counts = Counter(
        ngram for words in words_by_doc.values() for ngram in windows(words, width)
    )
    result = {}
    for doc_id, words in words_by_doc.items():
        starts = [
            start
            for start, ngram in enumerate(windows(words, width))
            if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        result[doc_id] = (len(words), len(removed), " ".join(remaining_words))
    return result


def without_later_repeats(
    texts: Texts, width: int
) -> dict[int, tuple[int, int, int, bytes]]:
    """Return (byte count, removed byte count, removed span count, remaining bytes) per document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if content[start : start + width] in seen:
                mask[start : start + width] = b"\1" * width
            seen.add(content[start : start + width])
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(content, mask) if not is_removed
        )
        result[doc_id] = (
            len(content),
            sum(mask),
            len(re.findall(b"\1+", mask)),
            remaining_bytes,
        )
    return result


def find_maximal_repeats(
    contents: list[bytes], min_length: int
) -> dict[bytes, set[tuple[int, int]]]:
    """Map each left- and right-maximal repeat to its (text index, start offset) occurrences."""
    substring_index = defaultdict(set)
    for text_index, content in enumerate(contents):
        for start, end in combinations(range(len(content) + 1), 2):
            if end - start >= min_length:
                substring_index[content[start:end]].add((text_index, start))

    def is_diverse(occurrences: set[tuple[int, int]], offset: int) -> bool:
        neighbours = {
            contents[n][max(0, start + offset) : start + offset + 1]
            for n, start in occurrences
        }
        return len(neighbours) > 1 or b"" in neighbours

    return {
        repeat: occurrences
        for repeat, occurrences in substring_index.items()
        if len(occurrences) > 1
        and is_diverse(occurrences, -1)
        and is_diverse(occurrences, len(repeat))
    }


def compute_text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        without_repeated_passages({0: text}, 5)[0][1],
    )


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = windows(words, min(shingle_words, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_components(nodes: list, has_edge) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check that the edit distance is at most `max_edits`, using furthest-reaching diagonals."""
    target_diag = len(right) - len(left)
    furthest = {0: -1}
    for n_edits in range(max_edits + 1):
        previous = furthest
        furthest = {}
        remaining = max_edits - n_edits
        for diag in range(
            max(-n_edits, target_diag - remaining),
            min(n_edits, target_diag + remaining) + 1,
        ):
            candidates = previous.get(diag, -2) + 1, previous.get(diag + 1, -2) + 1
            pos = max(*candidates, previous.get(diag - 1, -1))
            end = min(len(left), len(right) - diag)
            while pos < end and left[pos] == right[pos + diag]:
                pos += 1
            if diag == target_diag and pos >= end:
                return True
            furthest[diag] = pos
    return False


def normalize_line(line: str) -> str:
    cleaned = "".join(
        char if unicodedata.category(char)[0] in "LMN" else " " for char in line
    )
    return " ".join(cleaned.lower().split())


def deduplicate_lines(texts: Texts, min_similarity: float) -> Texts:
    lines_by_doc = {
        doc_id: (text or "").split("\n") for doc_id, text in sorted(texts.items())
    }
    normalized = sorted(
        {normalize_line(line) for lines in lines_by_doc.values() for line in lines}
        - {""}
    )
    ngrams = {line: set(map("".join, windows(line, 4))) for line in normalized}

    def is_near_duplicate(left: str, right: str) -> bool:
        max_edits = int((1 - min_similarity + 1e-12) * max(len(left), len(right)))
        # Each edit changes the length by at most one and removes at most four 4-grams.
        if (
            abs(len(left) - len(right)) > max_edits
            or len(ngrams[left] - ngrams[right]) > 4 * max_edits
        ):
            return False
        return is_within_edit_distance(left, right, max_edits)

    clusters = find_components(normalized, is_near_duplicate)
    seen = set()
    result = {}
    for doc_id, lines in lines_by_doc.items():
        remaining_lines = []
        for line in lines:
            cluster = clusters.get(normalize_line(line))
            if cluster is None or cluster not in seen:
                remaining_lines.append(line)
            seen.add(cluster)
        result[doc_id] = "\n".join(remaining_lines)
    return result


def tokenize_texts(texts: Texts, file_name: str, eos_id: int) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for doc_id, text in sorted(texts.items())
    }


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
