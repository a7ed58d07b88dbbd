"""URL filtering with a few allow/block rules and a block list of any size, without Python UDFs."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftright,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tillroll.functions.evaluation import evaluate_once
from tillroll.llm.columns import get_temp_column_name, sanitize_text, with_struct_fields
from tillroll.llm.groups import detect_hot_keys, materialize_and_clean_shuffle
from tillroll.operators.skew import salted_join

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(fbclid|gclid|msclkid|ref|utm_[^=]*)(=|$)"

# A Bloom filter block is one cache line of 64-bit words. Each URL sets one bit per word.
_BLOCK_WORDS = 8
_BLOCK_BYTES = 8 * _BLOCK_WORDS


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the paths that start with ``path`` on a host and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule's verdict is allow or block, not {self.verdict}")

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/news/``."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slashes, fragment and tracking
    parameters, and sorts the remaining parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = rtrim(extract_path(url), lit("/"))
    params = split(regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
    content_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = nullif(array_join(sort_array(content_params), "&"), lit(""))
    return when(extract_host(url) != "", concat_ws("?", concat(host, path), query))


def _best_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        rule_host = rule.host.lower()
        is_match = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(rule.path)
        name = lit(rule.name).alias("name")
        verdict = lit(rule.verdict).alias("verdict")
        return when(is_match, struct(name, verdict))

    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    no_rule = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, ranked), no_rule)


@dataclass(frozen=True)
class BlockList:
    """The distinct ``canonical`` URLs of a block list, and a blocked Bloom filter over them.

    ``bloom`` has one row per non-empty block, out of ``n_blocks`` in total.
    """

    urls: DataFrame
    bloom: DataFrame
    n_blocks: int

    def probe(self, df: DataFrame) -> DataFrame:
        """Flag Bloom filter hits on ``canonical`` as ``possible``. There are no false negatives."""
        with_block = df.withColumn("block", _bloom_block_index(self.n_blocks))
        bit_checks = (
            col("words")[word].bitwiseAND(mask) != 0
            for word, mask in enumerate(_bits())
        )
        is_candidate = coalesce(reduce(operator.and_, bit_checks), lit(False))
        probed = with_block.join(broadcast(self.bloom), "block", "left")
        return probed.withColumn("possible", is_candidate).drop("block", "words")


def _bloom_block_index(n_blocks: int) -> Column:
    return pmod(xxhash64("canonical"), lit(n_blocks))


def _bits() -> list[Column]:
    url_hash = xxhash64("canonical", lit("bits"))
    positions = (
        shiftright(url_hash, 6 * word).bitwiseAND(63) for word in range(_BLOCK_WORDS)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    ]


def build_block_list(
    blocked_urls: DataFrame,
    bytes_per_url: float = 2.0,
    max_filter_bytes: int = 1 << 27,
    url_col: str = "url",
) -> BlockList:
    """Build a block list for `filter_urls`, dropping duplicates and URLs without a host.

    The Bloom filter is broadcast, so its bit array is capped at ``max_filter_bytes``. A list that
    exceeds the cap only sends more false positives to the exact join. At two bytes per URL, the
    false positive rate is 0.1%.
    """
    canonical = blocked_urls.select(
        evaluate_once(canonical_url(sanitize_text(url_col))).alias("canonical")
    )
    urls = materialize_and_clean_shuffle(canonical.dropna().distinct())
    n_blocks = max(
        int(min(urls.count() * bytes_per_url, max_filter_bytes)) // _BLOCK_BYTES, 1
    )
    words = array(*map(bit_or, _bits())).alias("words")
    bloom = urls.groupBy(_bloom_block_index(n_blocks).alias("block")).agg(words)
    return BlockList(urls, materialize_and_clean_shuffle(bloom), n_blocks)


def filter_urls(
    pages: DataFrame,
    block_list: BlockList,
    rules: Sequence[Rule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, ``rule``, ``verdict`` and whether it is ``listed``.

    The longest matching rule applies, and block rules win ties. If no rule matches, a URL is
    blocked when its canonical form is in the block list. Only Bloom filter hits are shuffled, into
    a hash join that removes false positives and salts frequent URLs.

    A null URL or one without ``://`` has an empty host and path and is allowed. Every input row is
    returned exactly once, including duplicates. An empty block list blocks nothing.
    """
    url = sanitize_text(url_col)
    probed = block_list.probe(
        pages.select(
            struct("*").alias("page"),
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            evaluate_once(canonical_url(url)).alias("canonical"),
        )
    )
    candidates = probed.filter("possible")
    listed_urls = block_list.urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    verified = salted_join(
        candidates, listed_urls, detect_hot_keys(candidates, ["canonical"]), "left"
    )
    all_pages = verified.unionByName(
        probed.filter(~col("possible")), allowMissingColumns=True
    )

    rule = _best_matching_rule(col("host"), col("path"), rules)
    is_listed = col("listed").isNotNull()
    verdict = coalesce(rule["verdict"], when(is_listed, "block").otherwise("allow"))
    result = struct(
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        is_listed.alias("listed"),
    )
    temp_col = get_temp_column_name(pages)
    return with_struct_fields(
        all_pages.select("page.*", result.alias(temp_col)), col(temp_col)
    ).drop(temp_col)
