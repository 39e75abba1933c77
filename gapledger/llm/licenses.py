"""Detect licence notices using dictionary compression.

A text block containing a template compresses much better with that template as the dictionary, regardless
of line breaks, comment markers or surrounding text. Blocks around cue keywords are compressed with each
template, and the templates are ranked by bytes saved. Compression is barely affected by a single word, yet
one word can identify a different licence, so a candidate is accepted only if a word-level diff shows few
differences and none that change the meaning.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapledger.llm.license_templates import CUES, DECISIVE_WORDS, TEMPLATES, Template
from gapledger.llm.texts import map_batches, sanitised_text

_NOTICES_SCHEMA = (
    "notices array<struct<start: int, end: int, license: string, bytes_saved: int, similarity: double,"
    " differences: array<string>>>"
)
_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)+|[^\W_]+")
_NEGATIONS = {"not", "never", "longer"}
_SHORT_TEMPLATE_WORDS = 40
# The compressor skips matching in the last bytes of a buffer, and its entropy tables vary by a few bytes.
_COMPRESSION_PADDING = bytes(range(8))
_NOISE_BYTES = 4


class Notice(NamedTuple):
    """A detected licence notice, with `start` and `end` offsets in code points.

    Attributes:
        bytes_saved: Reduction in the block's compressed size when the template is used as the dictionary.
        similarity: Matching words divided by the word count of the template or notice, whichever is longer.
        differences: Template words missing from the notice (prefixed `-`) and added words (prefixed `+`).
    """

    start: int
    end: int
    license: str
    bytes_saved: int
    similarity: float
    differences: list[str]


@dataclass(frozen=True)
class LicenseScanner:
    """A licence notice detector with configurable templates and match thresholds.

    Attributes:
        cues: Keywords that select the blocks to scan. Every template must contain at least one.
        min_saving: Minimum bytes saved for a template to be a candidate, as a fraction of what it saves on
            its own text.
        min_similarity: Minimum `Notice.similarity` required to accept a match.
    """

    templates: Sequence[Template] = TEMPLATES
    cues: Sequence[str] = CUES
    min_saving: float = 0.3
    min_similarity: float = 0.85

    def __post_init__(self) -> None:
        for template in self.templates:
            if not re.search(self.cue_pattern, template.text):
                raise ValueError(f"no cue would lead to the template {template.text!r}")

    @property
    def cue_pattern(self) -> str:
        return "(?i)" + "|".join(
            r"\W{1,20}".join(map(re.escape, cue.split())) for cue in self.cues
        )

    def scan(self, texts: pa.Array) -> list[list]:
        return [[self._notices(text) for text in texts.to_pylist()]]

    def _notices(self, text: str) -> list[Notice]:
        """Find the notices in `text`, resolving overlaps in favour of the one with the most matching text."""
        cue_offsets = [match.start() for match in re.finditer(self.cue_pattern, text)]
        candidates = [
            notice
            for radius, dictionaries in self._by_reach.items()
            for start, end in _candidate_blocks(cue_offsets, radius)
            for notice in self._confirmed(
                list(_WORD.finditer(text, start, end)), dictionaries
            )
        ]
        selected, covered = [], bytearray(len(text))
        for notice in sorted(
            candidates,
            key=lambda notice: (notice.start - notice.end) * notice.similarity,
        ):
            if not any(covered[notice.start : notice.end]):
                covered[notice.start : notice.end] = b"\1" * (notice.end - notice.start)
                selected.append(notice)
        return sorted(selected)

    def _confirmed(
        self, tokens: list[re.Match], dictionaries: list[_TemplateDictionary]
    ) -> Iterator[Notice]:
        words = [_normalise_word(token[0]) for token in tokens]
        for bytes_saved, template in self._ranking(
            f" {' '.join(words)} ".encode(), dictionaries
        ):
            for first, last, similarity, differences in _find_alignments(
                template.words, words, self.min_similarity
            ):
                yield Notice(
                    tokens[first].start(),
                    tokens[last].end(),
                    template.license,
                    bytes_saved,
                    similarity,
                    differences,
                )

    def _ranking(
        self, block: bytes, dictionaries: list[_TemplateDictionary]
    ) -> list[tuple[int, _TemplateDictionary]]:
        baseline_size = _compressed_size(
            _build_compressor(None, dictionaries[0].reach), block
        )
        savings = [
            (baseline_size - _compressed_size(template.compressor, block), template)
            for template in dictionaries
        ]
        candidates = [
            (bytes_saved, template)
            for bytes_saved, template in savings
            if bytes_saved >= self.min_saving * template.full_saving - _NOISE_BYTES
        ]
        return sorted(candidates, key=lambda candidate: -candidate[0])

    @functools.cached_property
    def _by_reach(self) -> dict[int, list[_TemplateDictionary]]:
        """Group templates by search radius, since a long block would obscure a short template's savings."""
        groups = {}
        for template in map(_TemplateDictionary, self.templates):
            groups.setdefault(template.reach, []).append(template)
        return groups


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Return each row's `doc_id` and `notices`, with notices ordered by position in the text.

    Texts are scanned in full, and null or empty texts have no notices. Ties between templates are broken by
    bytes saved, then by template order. Rows are processed independently, including duplicates and rows with
    a null ID. Empty input gives an empty result, and other columns are not read. There is no shuffle, and
    texts without a cue keyword never leave the JVM.
    """
    scanner = scanner or LicenseScanner()
    candidate_text = F.when(
        F.col("text").rlike(scanner.cue_pattern), sanitised_text()
    ).otherwise("")
    return map_batches(docs, candidate_text, scanner.scan, _NOTICES_SCHEMA)


class _TemplateDictionary:
    """A tokenised template and its raw compression dictionary. `reach` is the search radius around a cue."""

    def __init__(self, template: Template) -> None:
        self.license = template.license
        self.words = [_normalise_word(word) for word in _WORD.findall(template.text)]
        content = f" {' '.join(self.words)} ".encode()
        self.reach = 1 << (3 * len(template.text) // 2).bit_length()
        self.compressor = _build_compressor(content, self.reach)
        baseline_size = _compressed_size(_build_compressor(None, self.reach), content)
        self.full_saving = baseline_size - _compressed_size(self.compressor, content)


def _candidate_blocks(cue_offsets: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Yield bounded-length ranges so that each cue has `radius` characters on both sides in at least one."""
    covered_until = 0
    for offset in cue_offsets:
        if offset >= covered_until:
            covered_until = offset + radius
            yield max(offset - radius, 0), covered_until + radius


def _compressed_size(compressor: zstandard.ZstdCompressor, content: bytes) -> int:
    return len(compressor.compress(content + _COMPRESSION_PADDING))


def _build_compressor(content: bytes | None, radius: int) -> zstandard.ZstdCompressor:
    """Build a compressor with the smallest tables that suit a template and block of this radius, for fast resets."""
    size_log = max(radius.bit_length(), 12)
    size_params = {
        "window_log": size_log + 3,
        "hash_log": size_log,
        "chain_log": size_log,
    }
    params = zstandard.ZstdCompressionParameters.from_level(
        6, min_match=4, **size_params
    )
    dictionary = content and zstandard.ZstdCompressionDict(
        content + b"." * len(_COMPRESSION_PADDING), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalise_word(word: str) -> str:
    return word.lower().replace("licenc", "licens")


def _find_alignments(
    template: list[str], words: list[str], min_similarity: float
) -> Iterator[tuple]:
    """Yield the first and last word indices, similarity and differences for each template match in `words`."""
    max_edits = int(len(template) * (1 - min_similarity))
    pending = [(0, len(words))]
    matcher = SequenceMatcher(None, template, words, autojunk=False)
    while pending:
        low, high = pending.pop()
        template_index, word_index, size = matcher.find_longest_match(
            0, len(template), low, high
        )
        if size < max(len(template) // (max_edits + 1), 1):
            continue
        offset = max(word_index - template_index - max_edits, low)
        window = words[
            offset : min(word_index - template_index + len(template) + max_edits, high)
        ]
        matches = SequenceMatcher(
            None, template, window, autojunk=False
        ).get_matching_blocks()[:-1]
        start, end = matches[0].b, matches[-1].b + matches[-1].size
        missing = _unmatched_words(
            template, [(match.a, match.size) for match in matches]
        )
        added = _unmatched_words(
            window[start:end], [(match.b - start, match.size) for match in matches]
        )
        similarity = (len(template) - len(missing)) / max(len(template), end - start)
        negations = _NEGATIONS.intersection(
            words[max(offset + start - 2, 0) : offset + start]
        )
        if (
            similarity >= min_similarity
            and not negations
            and not _changes_meaning(missing + added, template)
        ):
            differences = [f"-{word}" for word in missing] + [
                f"+{word}" for word in added
            ]
            yield offset + start, offset + end - 1, similarity, differences
            pending += [(low, offset + start), (offset + end, high)]
        else:
            pending += [(low, word_index), (word_index + size, high)]


def _unmatched_words(words: list[str], matches: list[tuple[int, int]]) -> list[str]:
    matched_indices = {
        index for start, size in matches for index in range(start, start + size)
    }
    return [word for index, word in enumerate(words) if index not in matched_indices]


def _changes_meaning(differences: list[str], template: list[str]) -> bool:
    """Return whether any differing word changes the meaning of the notice.

    Numbers matter only in short templates, where they are versions; in long ones they are clause numbers.
    """
    is_short_template = len(template) <= _SHORT_TEMPLATE_WORDS
    return any(
        word in DECISIVE_WORDS or (is_short_template and not word.isalpha())
        for word in differences
    )
