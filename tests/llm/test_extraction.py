from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastwatch.llm.boosting import GradientBoosting
from mastwatch.llm.dom import DomForest
from mastwatch.llm.extraction import (
    select_consistent_nodes,
    extract_text,
    fit_extractor,
    generate_synthetic_pages,
    extract_main_texts,
)
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

# Synthetic test pages, written by hand rather than sampled from the training layouts.
A, B, C, D, E = (
    " ".join(random_words(size, size)) + "." for size in (70, 45, 90, 55, 14)
)
MENU = "".join(f'<li><a href="/{word}">{word}</a></li>' for word in random_words(6, 0))
FIRST_PART = f"<h1>A title</h1><p>{A}</p>"
SECOND_PART = f"<h2>Part two</h2><p>{B}</p><ul><li>first point</li><li>second one</li></ul><p>{C}</p>"
ARTICLE = FIRST_PART + SECOND_PART
MAIN_TEXT = "\n".join(["A title", A, "Part two", B, "first point", "second one", C])
COMMENT = f"<div class=comment><b>Reader</b><p>{D}</p></div>"
LAYOUTS = {
    "tags": f"<header><nav><ul>{MENU}</ul></nav></header><main><article>{ARTICLE}</article></main>"
    f"<aside><p>{D}</p></aside><footer>{E}</footer>",
    "classes": f'<div id="topNav"><ul>{MENU}</ul></div><div class="cookie-bar">{E}</div><div class="wrap has-sidebar">'
    f'<div class="post-body">{ARTICLE}</div><div class="sidebar"><p>{D}</p></div></div>'
    f'<div class="site-footer">{E}</div>',
    "nameless": f'<div class="x1"><ul>{MENU}</ul></div><div class="x2">{ARTICLE}</div>'
    f'<div class="x3"><h3>More</h3><ul>{MENU}</ul></div><div class="x4">{E}</div>',
    "comments": f'<article>{ARTICLE}<section id="comments"><h3>Replies</h3>{COMMENT * 6}</section></article>',
    "interrupted": f"<article>{FIRST_PART}<div class=ad-slot>{E}</div><form><p>{E}</p><input></form>{SECOND_PART}"
    f"<div hidden>{D}</div></article>",
    "own elements": f"<body class='has-sidebar'><site-header><ul>{MENU}</ul></site-header>"
    f"<app-view>{ARTICLE}</app-view><comment-list><p>{D}</p><p>{E}</p></comment-list>"
    f"<cookie-consent><p>{E}</p></cookie-consent></body>",
    "encyclopedia": f'<div id="panel-x"><ul>{MENU}</ul></div><div id="content" role="main">'
    + ARTICLE.replace(
        "Part two", '<span class="headline" id="Cookies_and_tea">Part two</span>'
    )
    + f'</div><div id="footer"><ul><li>{E}</li></ul></div>',
    "listing": f"<nav>{MENU}</nav><main>"
    + ARTICLE.replace(
        f"<p>{B}</p>", f'<pre><code><span class="token comment">{B}</span></code></pre>'
    )
    + '<div class="pagination"><a href="/1">Older</a> <a href="/2">Newer</a></div></main>',
    "blog": f'<div id="page"><header id="masthead"><p class="site-title"><a href="/">Blog</a></p></header><main>'
    f'<article class="post type-post tag-cookies"><header class="entry-header"><h1>A title</h1></header>'
    f'<div class="entry-content"><p>{A}</p>{SECOND_PART}<div class="sharedaddy share-buttons"><ul>{MENU}</ul></div>'
    f'</div></article><div id="comments" class="comments-area"><ol>{COMMENT * 2}</ol></div></main>'
    f'<div id="secondary" class="widget-area"><section class="widget"><p>{E}</p></section></div></div>',
    "manual": f'<div class="toc"><ul>{MENU * 3}</ul></div><div role="main"><section id="a-title">{FIRST_PART}'
    f'<section id="search-options">{SECOND_PART}</section></section></div><div role="contentinfo"><p>{E}</p></div>',
    "paper": f'<div role="banner"><a href="/">Journal</a></div><article><section id="abstract">{FIRST_PART}</section>'
    f'<section id="related-work">{SECOND_PART}</section></article><div role="dialog"><p>{D}</p></div>',
    "table": f"<table><tr><td><ul>{MENU}</ul><td>{ARTICLE}<tr><td colspan=2>{E}</table>",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a &amp;\n b&#33;<br>c<p>d<b>e</b> &lt;f&gt;", ["a & b! c", "de <f>"]),
        (
            "<title>t</title><script>'</p>x'</script><!-- <p>y --><STYLE>z</style >a < b",
            ["a < b"],
        ),
        (
            '<div title="a>b">x</span></p></ul>y<hr>z</div><script>never closed',
            ["x", "y", "z"],
        ),
        (
            "<p>a<svg><svg><text>x</text></svg><text>y</text></svg>b<svg/> c<video><p>z</p></video>d",
            ["ab cd"],
        ),
        (
            "<div><canvas>never closed</div>a <a title='the hidden cost' href=/>b</a><img class=ad>c",
            ["a bc"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>d<a href", ["a", "b", "c", "d"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert list(filter(None, DomForest([html]).text)) == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p>|</p>|<div class=ad>|</div>|<td>|<a href>|<b hidden>|<b>|</b>|<svg>|<|x| ".split(
                    "|"
                )
            )
        ).map("".join),
        min_size=1,
    )
)
def test_features_are_finite_and_do_not_depend_on_other_pages(pages):
    batch_features = DomForest(pages).features()
    assert np.isfinite(batch_features).all()
    assert np.array_equal(
        batch_features, np.vstack([DomForest([page]).features() for page in pages])
    )


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_node_selection_maximizes_score_without_orphan_nodes(nodes):
    parents = [raw_parent % max(node, 1) for node, (raw_parent, _) in enumerate(nodes)]
    logits = [logit for _, logit in nodes]
    valid_masks = [
        mask
        for mask in product((False, True), repeat=len(nodes))
        if all(
            mask[parent] or not is_selected
            for parent, is_selected in zip(parents, mask)
        )
    ]
    selected_mask = tuple(select_consistent_nodes(parents, logits))
    assert selected_mask in valid_masks and np.dot(selected_mask, logits) == max(
        np.dot(mask, logits) for mask in valid_masks
    )


def test_gradient_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.3) != (features[:, 1] > -0.5)
    booster = GradientBoosting().fit(features[:3000], labels[:3000].astype(float))
    assert np.mean((booster.logits(features[3000:]) > 0) == labels[3000:]) > 0.95


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text_from_handwritten_layouts(model, layout):
    assert extract_main_texts([LAYOUTS[layout]], model) == [MAIN_TEXT]


@pytest.mark.parametrize(
    "name",
    ["discussion", "side-effects", "social-impact", "legal-status", "cookie-recipes"],
)
def test_keeps_article_sections_with_boilerplate_like_ids(model, name):
    pages = [
        f'<article>{FIRST_PART}<section id="{name}">{SECOND_PART}</section></article>',
        f'<article><section id="{name}">{FIRST_PART}</section><section>{SECOND_PART}</section></article>',
        f"<article>{ARTICLE.replace(f'<p>{C}</p>', f'<section id={name}><p>{C}</p></section>')}</article>",
        f"<article>{ARTICLE.replace('<h2>', f'<h2 id={name}>')}</article>",
    ]
    pages_with_boilerplate = [
        f"<nav><ul>{MENU}</ul></nav>{page}<footer>{E}</footer>" for page in pages
    ]
    assert extract_main_texts(pages + pages_with_boilerplate, model) == [MAIN_TEXT] * 8


def test_removes_boilerplate_with_section_like_ids(model):
    boilerplate = f'<div id="social-links"><ul>{MENU}</ul></div>'
    boilerplate += f'<section id="discussion"><h3>Join in</h3>{COMMENT * 3}</section>'
    pages = [
        f"<article>{ARTICLE}{boilerplate}</article>",
        f"<article>{ARTICLE}</article>{boilerplate}",
    ]
    assert extract_main_texts(pages, model) == [MAIN_TEXT] * 2


@pytest.mark.parametrize(
    "inset",
    [
        f'<span class="advert"><span>Buy</span> {E}</span>',
        f'<ins class="ad">{E}</ins>',
        f"<cookie-banner>{D}</cookie-banner>",
        f'<span style="color: red; display: none">{E}</span>',
        f'<video src="clip.mp4">{E}</video>',
        f"<svg><svg><text>one</text></svg><text>{E}</text></svg>",
    ],
)
def test_removes_inline_boilerplate_without_splitting_paragraph(model, inset):
    first_word, rest = A.split(" ", 1)
    pages = [
        f"<article>{ARTICLE.replace(A, f'{first_word} {inset} {rest}')}</article>",
        f"<article>{FIRST_PART}{inset}{SECOND_PART}</article>",
        f"{inset}<article>{ARTICLE}</article>{inset}",
    ]
    assert extract_main_texts(pages, model) == [MAIN_TEXT] * 3


def test_retained_inline_element_keeps_its_position():
    forest = DomForest(
        ["<p>a<b class=ad>b <i hidden>c</i></b> d<p>e<span class=ad>f<p>g"]
    )
    assert list(filter(None, forest.blocks([True] * len(forest.text)))) == [
        "ab c d",
        "ef",
        "g",
    ]
    assert list(
        filter(None, forest.blocks([text not in "cf" for text in forest.text]))
    ) == ["ab d", "e", "g"]


def test_extraction_is_accurate_on_unseen_layouts(spark, model):
    pages = extract_text(
        generate_synthetic_pages(spark, 400, first=10_000), model
    ).collect()
    word_set_pairs = [
        (set(page.text.split()), set(page.main_text.split())) for page in pages
    ]
    assert (
        np.mean(
            [
                (len(actual & expected) + 1) / (len(actual | expected) + 1)
                for actual, expected in word_set_pairs
            ]
        )
        > 0.95
    )


def test_handles_edge_case_pages_conflicting_columns_and_empty_input(spark, model):
    deeply_nested_html = "<div>" * 5000 + f"<article>{ARTICLE}"
    long_html = f"<article><h1>T</h1>{f'<p>{A}' * 5000}</article>"
    rows = [
        (0, None),
        (1, ""),
        (2, "<html><script>x</script>"),
        (3, deeply_nested_html),
        (4, long_html),
        *[(5, LAYOUTS["tags"])] * 2,
    ]
    pages = with_conflicting_columns(make_df(spark, rows, "page_id long, html string"))
    extracted_df = extract_text(pages, model).checkpoint()
    assert_conflicting_columns_preserved(extracted_df)
    assert [
        text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")
    ] == ["", "", "", MAIN_TEXT, "\n".join(["T", *[A] * 5000]), MAIN_TEXT, MAIN_TEXT]
    assert extract_text(pages.limit(0), model).collect() == []
