"""Label web pages by the quality of their text, avoiding the need for a manual site blocklist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.quality import Classifier
from tickerloom.operators.partitioning import with_columns_no_pushdown

# HTML elements that contain code or site-wide boilerplate.
_BOILERPLATE_TAGS = "title|script|style|template|noscript|nav|header|footer|aside"
# HTML elements that start a new line.
_BLOCK_TAGS = "p|br|div|h[1-6]|li|tr|pre|blockquote|section|article|main"
# Entities for reserved HTML characters. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&amp;": "&",
}


def extract_body_text(html: Column | str) -> Column:
    """Extract a page's text, one line per block, without navigation, header, footer or code.

    Null input yields an empty string. An unclosed comment or boilerplate element is stripped
    through the end of the page.
    """
    boilerplate_pattern = (
        rf"(?is)<(?:!--.*?(?:-->|\z)|({_BOILERPLATE_TAGS})[\s>].*?(?:</\1\s*>|\z))"
    )
    text = F.regexp_replace(F.coalesce(html, F.lit("")), boilerplate_pattern, "")
    text = F.regexp_replace(text, rf"(?i)</?(?:{_BLOCK_TAGS})(?:[\s/][^<>]*)?>", "\n")
    text = F.regexp_replace(text, r"<[A-Za-z/!?][^<>]*>", "")
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.btrim(F.regexp_replace(text, r"\n\s+", "\n"), F.lit(" \t\r\n"))


def label_pages(
    pages: DataFrame, classifier: Classifier, min_confidence: float = 0.8
) -> DataFrame:
    """Return ``page_id`` and ``bad`` (0 or 1) for pages whose ``html`` is confidently classified.

    Each row is scored independently and without a shuffle, regardless of its length. Pages with no
    text are not labelled, and empty input produces no labels.
    """
    bodies = with_columns_no_pushdown(
        pages.select("page_id", "html"), text=extract_body_text("html")
    )
    scored = classifier.score_texts(bodies.filter(F.col("text") != ""), "page_id")
    score = F.col("score")
    is_confident = F.greatest(score, 1 - score) >= min_confidence
    return scored.filter(is_confident).select(
        "page_id", (score < 0.5).cast("int").alias("bad")
    )
