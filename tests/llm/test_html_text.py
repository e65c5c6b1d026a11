import math
import random
import re
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopcast.llm.html_features import (
    INITIAL_WEIGHTS,
    element_features,
    classify_extents,
    token_features,
)
from hoopcast.llm.html_text import TokenWeights, find_max_subarray, extract_main_text
from hoopcast.llm.html_tokens import tokenize
from hoopcast.session import create_local_dataframe
from hoopcast.sources.tables import read_table
from tests.llm.corpus import make_documents_df, random_text

UNTRAINED_WEIGHTS = TokenWeights()
LINKS = "<ul>" + '<li><a href="/x">Other page</a></li>' * 5 + "</ul>"
MARKUP_FRAGMENTS = "< > / = \" ' <p </p> <nav> </nav> <article> <a> <li> <svg/> <!-- <style> x &".split()
LAYOUTS = [
    f"<header>Site{LINKS}</header><article>{{}}</article><div>Some words beside it</div><footer>End</footer>",
    f'<div id="cookie-bar">Cookies</div><nav>{LINKS}</nav><main>{{}}<div class="comments"><p>Nice</p></div></main>',
    f'<body class="has-sidebar"><div>{LINKS}</div><div class="post">{{}}</div><aside><p>About us</p></aside>',
    f"<div><div>{LINKS}</div></div><div><div>{{}}</div></div><div><div>{LINKS}<div>Imprint</div></div></div>",
]


@pytest.fixture(scope="module", params=["untrained", "trained"])
def weights(request, spark, data_dir):
    return (
        TokenWeights.fit(read_table(spark, data_dir, "pages"))
        if request.param == "trained"
        else UNTRAINED_WEIGHTS
    )


def reference_extract_text(weights, markup):
    """Extract the main text by scoring each token and finding the highest-scoring region by brute force."""
    page = tokenize(markup)
    extents = classify_extents(page)
    features_by_element = (
        element_features(e.tag, e.names, e.is_hidden, extent)
        for e, extent in zip(page.elements, extents)
    )
    element_scores = [
        sum(weights.get(name, 0) * value for name, value in features)
        for features in features_by_element
    ]

    def score_containers(element_indices):
        return min(
            max(sum(element_scores[k] for k in element_indices if extents[k]), 0), 5
        )

    scores, texts = [], []
    for token_index, (token, feature_names) in enumerate(
        zip(page.tokens, token_features(page, extents))
    ):
        ancestors = [
            k
            for k, element in enumerate(page.elements)
            if element.start <= token_index < element.stop
        ]
        context_score = min(sum(max(element_scores[k], 0) for k in ancestors), 5) + sum(
            min(element_scores[k], 0) for k in ancestors
        )
        competing_score = max(
            score_containers(range(len(element_scores))) - score_containers(ancestors),
            0,
        )
        probability = 1 / (
            1
            + math.exp(
                1.5 * competing_score
                - context_score
                - sum(weights.get(name, 0) for name in feature_names)
            )
        )
        scores.append(
            0
            if context_score < -3.5
            else token.count * probability**3 if token.text else math.log(probability)
        )
        texts.append(
            "\n" if token.breaks_block else token.text * (context_score >= -3.5)
        )
    regions = (
        slice(start, stop)
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    )
    return re.sub(
        "\n+",
        "\n",
        "".join(texts[max(regions, key=lambda region: sum(scores[region]))]),
    ).strip()


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp; b&nbsp; &#233;&lt;p&gt;\n c</p><p> </p><P>d<br>e",
            "a & b é<p> c\nd\ne",
        ),
        (
            '<script>x="</p>"</script><!-- <p>no --><p title="a>b">un<b>broken</b> 1 < 2',
            "unbroken 1 < 2",
        ),
        (
            '<article><p>One</p><div class="ad">Buy <b>now</b></div><form>Mail<input></form><p>Two</article>',
            "One\nTwo",
        ),
        (
            "<article><header><h1>Head</h1></header><p><a href=x>Go</a> on <a>here</a></article>",
            "Head\nGo on here",
        ),
        (
            "<article><p>The long story itself</p></article><article>A teaser</article>",
            "The long story itself",
        ),
        (
            "<article>Story</article><section id=comments><article>A much longer reply</article></section>",
            "Story",
        ),
        ('<p class="notice">Read this<p>Real text', "Real text"),
        (
            "<form><h1>Head</h1><p>All inside one form</p></form>",
            "Head\nAll inside one form",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a\nb\nc\nd",
        ),
        pytest.param(
            f"&#{'0' * 5_000}65;&#{'9' * 5_000};",
            "A\ufffd",
            id="huge character numbers",
        ),
        ("<nav>Home</nav><footer>End", ""),
        (
            "<title>T</title>Plain text<p hidden>unseen</p><script>never closed",
            "Plain text",
        ),
    ],
)
def test_extracts_main_text_from_example_pages(weights, page, text):
    assert weights.main_text(page) == text


STORY, MORE, OTHER = (
    " ".join(random_text(random.Random(seed), 45).split()) for seed in range(3)
)
BODY = f"<p>{STORY}</p><p>{MORE}</p>"


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            f'<h1>Head</h1><article class="post comments-open">{BODY}</article>',
            ["Head", STORY, MORE],
        ),
        (
            f'<div class="content-sidebar-wrap"><article><h2>Head</h2>{BODY}</article></div>',
            ["Head", STORY, MORE],
        ),
        (
            f'<div class="content-sidebar-wrap"><h2>Head</h2>{BODY}<aside>{OTHER}</aside></div>',
            ["Head", STORY, MORE],
        ),
        (f"<form><div><h2>Head</h2>{BODY}</div></form>", ["Head", STORY, MORE]),
        (
            f'<article>{BODY}<section id="related-work"><p>{OTHER}</p></section></article>',
            [STORY, MORE, OTHER],
        ),
        (
            f'<div><section id="related-work"><p>{OTHER}</p></section>{BODY}</div>',
            [OTHER, STORY, MORE],
        ),
        (
            f'<article><p>{STORY}<h2 id="social-impact">Impact</h2><p>{MORE}</article>',
            [STORY, "Impact", MORE],
        ),
        (
            f'<main>{BODY}<pre><span class="hljs-comment comment"># note</span></pre></main>',
            [STORY, MORE, "# note"],
        ),
        (
            f"<main>{BODY}</main><div><article><h3>Next</h3><p>{OTHER}</p></article></div>",
            [STORY, MORE],
        ),
        (f"<article><p>{OTHER}</p></article><main>{BODY}</main>", [STORY, MORE]),
        (
            f'<div>{BODY}</div><div id="comments">{f"<p>{OTHER}</p>" * 30}</div>',
            [STORY, MORE],
        ),
        (
            f'<main><article class=post>{BODY}<div class="postComments">{BODY * 9}</div></article></main>',
            [STORY, MORE],
        ),
        (
            f'<article><p>{STORY}</p><div class="related-posts">{LINKS * 20}</div><p>End.</p></article>',
            [STORY, "End."],
        ),
        (
            f'<div class="cookie-notice">{BODY}</div><div class="sidebar">{BODY}</div><p>Brief.</p>',
            ["Brief."],
        ),
        (
            f"<article><h1>Head</h1><p>Brief.</p></article><div>{BODY}</div>",
            ["Head", "Brief."],
        ),
        (f'<div class="sidebar-left"><h1>Head</h1>{BODY}</div>', ["Head", STORY, MORE]),
        (
            f'<main><p>{STORY}</p><div class="ad-leaderboard">{OTHER}</div>{BODY}</main>',
            [STORY, STORY, MORE],
        ),
        (
            f"<div><p>{'春天到了' * 30}</p></div><div>All of this is ours</div>",
            ["春天到了" * 30],
        ),
    ],
    ids=range(18),
)
def test_boilerplate_class_and_id_names_do_not_remove_main_content(
    weights, page, blocks
):
    full_page = f"<html><body><header>Site</header><nav>{LINKS}</nav>{page}<footer>Imprint</footer></body></html>"
    assert weights.main_text(full_page).split("\n") == blocks


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:stop])
        for start in range(len(scores) + 1)
        for stop in range(len(scores) + 1)
    )
    assert sum(scores[slice(*find_max_subarray(scores))]) == max_sum


def test_max_subarray_returns_first_region_on_tie():
    assert find_max_subarray([2, -5, 2]) == (0, 1)


@settings(deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = UNTRAINED_WEIGHTS.main_text("".join(fragments))
    assert text == text.strip()


def test_handles_multiple_layouts_and_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [random_text(rng, rng.randint(30, 200)) for _ in range(80)] + [
        random_text(rng, 200_000)
    ]
    articles = (
        "".join(f"<p>{line}</p>" for line in text.split("\n")) for text in texts
    )
    pages = [LAYOUTS[n % 4].format(article) for n, article in enumerate(articles)]
    rows = [(n, page, "old") for n, page in enumerate(pages)] + [
        (None, None, None),
        (0, "", ""),
        (0, pages[0], "old"),
    ]
    result_df = extract_main_text(
        make_documents_df(spark, rows, "page_id long, html string, text string")
    )
    assert "html" not in result_df.columns and "score" in result_df.columns
    assert [row.text for row in result_df.collect()] == [*texts, "", "", texts[0]]


def test_fit_learns_weights_from_labels(spark):
    page = '<div class="notice">A story told in quite a few words</div><center>The site says goodbye now</center>'
    labelled_rows = [
        (f"{page}<!-- {n} -->", 0, page.index("<center>")) for n in range(500)
    ]
    weights = TokenWeights.fit(
        create_local_dataframe(
            spark, labelled_rows, "html string, content_start int, content_end int"
        )
    )
    assert (
        weights.main_text(page)
        == "A story told in quite a few words"
        != UNTRAINED_WEIGHTS.main_text(page)
    )


def test_learned_class_names_generalize_to_unseen_layouts_without_semantic_tags(spark):
    rng = random.Random(2)

    def make_paragraphs(count):
        return [
            " ".join(random_text(rng, rng.randint(20, 60)).split())
            for _ in range(count)
        ]

    def make_element(tag, class_name, blocks):
        return (
            f'<{tag} class="{class_name}">'
            + "".join(f"<p>{block}</p>" for block in blocks)
            + f"</{tag}>"
        )

    def make_page(content_tag, boilerplate_tag, n_paragraphs):
        content = make_paragraphs(n_paragraphs)
        elements = [
            make_element(boilerplate_tag, name, make_paragraphs(1))
            for name in rng.sample(["leser", "x17", "werbung", "kasten"], 2)
        ]
        elements.insert(rng.randint(0, 2), make_element(content_tag, "", content))
        return "".join(elements), "\n".join(content)

    trained = TokenWeights.fit(
        create_local_dataframe(
            spark,
            [make_page("article", "div", 6)[:1] for _ in range(60)],
            "html string",
        )
    )
    assert all(
        trained.weights[name] == weight
        for name, weight in INITIAL_WEIGHTS.items()
        if "article" in name
    )
    unseen_pages = [
        make_page(
            rng.choice(["td", "section"]), rng.choice(["td", "li"]), rng.randint(2, 4)
        )
        for _ in range(100)
    ]
    assert (
        sum(trained.main_text(markup) == content for markup, content in unseen_pages)
        >= 98
    )
    assert (
        sum(
            UNTRAINED_WEIGHTS.main_text(markup) == content
            for markup, content in unseen_pages
        )
        <= 10
    )
    for weights in (trained, UNTRAINED_WEIGHTS):
        for markup in [markup for markup, _ in unseen_pages] + [
            layout.format(BODY) for layout in LAYOUTS
        ]:
            assert weights.main_text(markup) == reference_extract_text(
                weights.weights, markup
            )


def test_extracts_same_text_from_shared_pages_without_semantic_tags_or_class_names(
    spark, data_dir
):
    trained = TokenWeights.fit(read_table(spark, data_dir, "pages"))
    pages = [
        row.html
        for row in read_table(
            spark, str(Path(data_dir).with_name("sf0.01")), "pages"
        ).collect()
    ]
    plain_pages = [
        re.sub(r"(article|nav|footer|div class=\"ad\")>", "div>", page)
        for page in pages
    ]
    assert trained.main_texts(plain_pages) == trained.main_texts(pages)


def test_content_boundaries_learned_from_semantic_tags_generalize_to_plain_divs(spark):
    rng = random.Random(1)

    def make_page(wrapper_tag):
        content, replies = (
            " ".join(random_text(rng, size).split()) for size in (150, 40)
        )
        return (
            f"<{wrapper_tag}><p>{content}</p></{wrapper_tag}><div><div><p>{replies}</p></div></div>",
            content,
        )

    weights = TokenWeights.fit(
        create_local_dataframe(
            spark, [make_page("article")[:1] for _ in range(100)], "html string"
        )
    )
    plain_page, content = make_page("div")
    assert (
        weights.main_text(plain_page)
        == content
        != UNTRAINED_WEIGHTS.main_text(plain_page)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(create_local_dataframe(spark, [], "html string")).collect()
        == []
    )
