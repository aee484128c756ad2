"""Labelled page layouts from which the HTML model learns.

The layouts are written for this purpose. Each combines a frame that sites use for their
articles with the boilerplate around it; ``data-content`` tells which elements are content.
"""

from __future__ import annotations

#: Opening tags of article bodies.
BODIES = ["article", "main", "div class=article", "div class=post", "div class=content", "div id=content", "section class=story",
          "div class='entry content'", "div class='post body'", "div itemprop=text class=text", "div role=main", "td class=main"]
#: Opening tags of what surrounds an article or is set into it.
BOILERPLATE = ["aside", "footer", "header", "div class=ad", "div class=ads", "div class='advert banner'", "div class=advertisement",
               "div class=sponsored", "div class=promo", "div class=sidebar", "div id=sidebar", "div class=widget", "div class=menu",
               "div id=navigation", "ul class=nav", "div class=navbar", "div class=breadcrumb", "div class=breadcrumbs",
               "div class=footer", "div id=footer", "div class=header", "div id=header", "div class=masthead", "div class=comments",
               "div id=comments", "section class=comments", "div class=comment", "ol class='comment list'", "div class=replies",
               "div class=reply", "div class=discussion", "div class=cookie", "div id='cookie notice'", "div class=consent",
               "div class=gdpr", "div class=notice", "div class=alert", "div class=newsletter", "div class=subscribe",
               "div class=signup", "div class=login", "div class=search", "div class=share", "div class=social",
               "div class=related", "div class=recommended", "div class=more", "div class=popular", "div class=trending",
               "div class=tags", "div class=pagination", "div class=popup", "div class=modal", "div class=overlay",
               "div class=copyright", "div class=legal", "div class=disclaimer", "div class=toolbar", "div role=navigation",
               "div role=banner", "div role=contentinfo", "div role=complementary"]
WORDS = "the article tells in whole sentences what happened, to whom, when and why it matters to its readers. "


def _close(tag: str) -> str:
    return f"</{tag.split()[0]}>"


def labelled_pages() -> list[str]:
    """One page for every pair of a body and a kind of boilerplate, with texts of several lengths."""
    pages = []
    for k, body in enumerate(BODIES):
        for j, other in enumerate(BOILERPLATE):
            size = (k + j) % 5
            long, short = WORDS * (1 + size * size), WORDS[:20 + 15 * size]
            inner = (f"<h3>{short}</h3><p>{long}</p><div><p>{short}</p></div>", f"<p>{long}</p><p>{long}</p>", f"<ul><li><a href=x>{short}</a></li><li><a href=y>{short}</a></li></ul>",
                     short)[k % 4]
            aside = "".join(f"<{tag} data-content=0>{inner}{_close(tag)}" for tag in (other, *BOILERPLATE[j - 2:j], "form", "nav"))
            article = (f"<{body} data-content=1><h1>{short}</h1><p>{long}</p>{aside if j % 2 else ''}<h2>{WORDS[:30]}</h2>{f'<p>{short}</p>' * 8}<p>{short}"
                       f"<a href=z>{WORDS[:10]}</a></p><blockquote><p>{short}</p></blockquote><ul><li>{short}</li></ul>"
                       f"<table><tr><td>{short}</td></tr></table><pre>{short}</pre><figure><figcaption>{short}</figcaption></figure>{_close(body)}")
            pages.append(f"<html><body data-content=1>{'' if j % 2 else aside}<div>{article}</div>"
                         f"<footer data-content=0>{long if k % 2 else short}</footer></body></html>")
    return pages
