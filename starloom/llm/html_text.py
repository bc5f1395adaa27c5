"""Extract the main text of web pages by scoring their element trees."""

from pyspark.sql import Column

from starloom.llm.columns import apply_text_kernel
from starloom.llm.kernels.page_tree import main_texts


def extract_main_text(html: Column | str) -> Column:
    """Extract a page's main text, dropping menus, headers, footers, sidebars, notices, ads, forms and comments.

    Each paragraph is scored by length and comma count, and its score propagates to its ancestors with decreasing
    weight. Container scores are discounted by link density. The top-scoring container (the first on ties) is kept,
    along with siblings that continue its content. Tags and names only weight the score, unless they clearly mark
    boilerplate, like ``<nav>`` or ``class="cookie-notice"``. Character references are decoded, whitespace within a
    block is collapsed to a single space, and blocks are joined in document order, separated by a blank line.

    The full page is parsed regardless of length or nesting depth, and unclosed or unmatched tags are tolerated. Null
    pages and pages without main text return an empty string. The result depends only on ``html``, so duplicate rows
    get identical results, other columns have no effect, and empty input gives empty output.
    """
    return apply_text_kernel(main_texts, "string", html)
