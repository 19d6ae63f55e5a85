"""Download links on stored index pages, and the archives still to fetch.

Index pages are parsed with Spark's regular-expression functions: comments,
scripts and styles are removed, every ``<a …>…</a>`` element is cut out in
document order, its visible text is its inner HTML without tags and with
character references decoded, and its ``href`` is resolved
against the page address by RFC 3986 rules (scheme-relative, root-relative
and ``../`` references, with dot segments removed by an array fold).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import base_name

# The three match archives the service downloads by default.
ALLOWED_ARCHIVES = ("tests_json.zip", "odis_json.zip", "t20s_json.zip")

# The rest of a tag after its name; a quoted attribute may hold ``>``.
_ATTRIBUTES = r"""(?:\s(?:[^>"']++|"[^"]*"|'[^']*')*+)?>"""
_ANCHOR = rf"(?is)<a{_ATTRIBUTES}.*?</a\s*>"
_OPEN_TAG = rf"(?is)^<a{_ATTRIBUTES}"
_INNER = rf"(?is)^<a{_ATTRIBUTES}(.*)</a\s*>$"
_TAG = rf"(?is)</?[a-z][^\s>]*{_ATTRIBUTES}"
_HREF = r"""(?is)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"

_REFERENCE_OR_TEXT = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z]{2,4});|[^&]+|&"
# Characters that HTML names in addresses and short labels.
_NAMED = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&nbsp;": " "}


def decode_references(text: Column) -> Column:
    """Replace numeric and the common named character references."""

    def decoded(part: Column) -> Column:
        hexadecimal = F.regexp_extract(part, "^&#[xX]([0-9a-fA-F]+);$", 1)
        decimal = F.regexp_extract(part, "^&#([0-9]+);$", 1)
        code = F.when(hexadecimal != "", F.conv(hexadecimal, 16, 10)).when(decimal != "", decimal).cast("int")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        out = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
        for name, character in _NAMED.items():
            out = out.when(part == name, F.lit(character))
        return out.otherwise(part)

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_REFERENCE_OR_TEXT), F.lit(0)), decoded), "")


def _trim(text: Column) -> Column:
    """Without white space of any alphabet, no-break spaces included, at the ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def _href(anchor: Column) -> Column:
    tag = F.regexp_extract(anchor, _OPEN_TAG, 0)
    parts = [F.regexp_extract(tag, _HREF, i) for i in (1, 2, 3)]
    has_attr = tag.rlike(_HREF)
    value = F.when(parts[0] != "", parts[0]).when(parts[1] != "", parts[1]).otherwise(parts[2])
    return F.when(has_attr, _trim(decode_references(value)))


def _visible_text(anchor: Column) -> Column:
    inner = F.regexp_extract(anchor, _INNER, 1)
    return _trim(decode_references(F.regexp_replace(inner, _TAG, "")))


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 §5.2.4 on an absolute path: ``.`` segments vanish and ``..``
    drops the segment before it."""
    segments = F.split(path, "/")
    rest = F.slice(segments, 2, F.greatest(F.size(segments) - 1, F.lit(0)))
    folded = F.aggregate(
        rest,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(s == ".", acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    trailing = F.element_at(segments, -1).isin(".", "..")
    return F.concat(F.lit("/"), F.array_join(folded, "/"), F.when(trailing & (F.size(folded) > 0), F.lit("/")).otherwise(F.lit("")))


def resolve_url(base: Column, ref: Column) -> Column:
    """Absolute address of reference ``ref`` found on the page at ``base``."""
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    authority = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    base_path = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    base_no_frag = F.regexp_extract(base, r"^([^#]*)", 1)
    base_no_query = F.regexp_extract(base, r"^([^?#]*)", 1)
    origin = F.concat(scheme, F.lit("://"), authority)
    ref_path = F.regexp_extract(ref, r"^([^?#]*)", 1)
    ref_tail = F.regexp_extract(ref, r"^[^?#]*(.*)$", 1)
    directory = F.regexp_replace(
        F.when(base_path == "", F.lit("/")).otherwise(base_path), r"[^/]*$", ""
    )
    return (
        F.when(ref.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), ref)
        .when(ref.startswith("//"), F.concat(scheme, F.lit(":"), ref))
        .when(ref == "", base_no_frag)
        .when(ref.startswith("#"), F.concat(base_no_frag, ref))
        .when(ref.startswith("?"), F.concat(base_no_query, ref))
        .when(ref.startswith("/"), F.concat(origin, remove_dot_segments(ref_path), ref_tail))
        .otherwise(F.concat(origin, remove_dot_segments(F.concat(directory, ref_path)), ref_tail))
    )


def anchors(pages: DataFrame) -> DataFrame:
    """Every anchor outside comments, scripts and styles: ``page_id, url, pos,
    text, href``."""
    html = F.regexp_replace(F.col("html"), _HIDDEN, "")
    found = pages.where(F.col("html").isNotNull()).select(
        "page_id", "url", F.posexplode(F.regexp_extract_all(html, F.lit(_ANCHOR), 0)).alias("pos", "anchor")
    )
    return found.select("page_id", "url", "pos", _visible_text(F.col("anchor")).alias("text"), _href(F.col("anchor")).alias("href"))


def extract_links(pages: DataFrame, label: str = "JSON", suffixes: tuple[str, ...] = (".zip", ".json")) -> DataFrame:
    """Links whose anchor text is exactly ``label`` and whose resolved address
    ends in one of ``suffixes``; per page and file name the last such link
    in document order wins.  Columns ``page_id, file_name, url``."""
    a = anchors(pages).where((F.col("text") == label) & F.col("href").isNotNull())
    resolved = a.select("page_id", "pos", resolve_url(F.col("url"), F.col("href")).alias("link"))
    ends = None
    for s in suffixes:
        e = F.col("link").endswith(s)
        ends = e if ends is None else ends | e
    kept = resolved.where(ends).withColumn("file_name", base_name("link"))
    return kept.groupBy("page_id", "file_name").agg(F.max_by("link", "pos").alias("url"))


def select_archives(links: DataFrame, allowed: tuple[str, ...] = ALLOWED_ARCHIVES) -> DataFrame:
    """Links whose file name is on the allow-list (exact, case-sensitive)."""
    return links.where(F.col("file_name").isin(*allowed))


def pending_archives(
    pages: DataFrame,
    fetch_log: DataFrame,
    allowed: tuple[str, ...] = ALLOWED_ARCHIVES,
) -> DataFrame:
    """Allowed archives whose download or extraction the manifest lacks.

    Per file name the link of the most recently fetched page is used (ties to
    the larger ``page_id``).  ``needs_download`` checks for a ``downloaded``
    row with the file name, ``needs_extract`` for an ``extracted`` row with
    the stem (the name without ``.zip``); names compare exactly.
    """
    chosen = (
        select_archives(extract_links(pages), allowed)
        .join(pages.select("page_id", "fetched_at"), "page_id")
        .groupBy("file_name")
        .agg(F.max_by("url", F.struct("fetched_at", "page_id")).alias("url"))
        .withColumn("stem", F.regexp_replace("file_name", r"\.zip$", ""))
    )
    downloaded = fetch_log.where(F.col("stage") == "downloaded").select(F.col("file_name").alias("_d")).distinct()
    extracted = fetch_log.where(F.col("stage") == "extracted").select(F.col("file_name").alias("_e")).distinct()
    flagged = (
        chosen.join(downloaded, chosen["file_name"] == downloaded["_d"], "left")
        .join(extracted, chosen["stem"] == extracted["_e"], "left")
        .select(
            "file_name",
            "url",
            F.col("_d").isNull().alias("needs_download"),
            F.col("_e").isNull().alias("needs_extract"),
        )
    )
    return flagged.where(F.col("needs_download") | F.col("needs_extract"))
