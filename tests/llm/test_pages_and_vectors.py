"""Page extraction and vector search on made-up pages and vectors."""
import numpy as np

from eventyard.llm import site_trees, vector_graph


def page(k, body):
    return (k, f"https://site.example/{k}", body)


def test_article_without_its_surroundings(text_spark):
    body = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li>Home</ul></nav>
      <div class="ad">Buy &amp; save</div><article><header><h1>A  title</h1></header><p><b>One &lt;two&gt;<br><p>three
      <a href="x>y">four</a>&nbsp;five<!-- no --></p><ul><li>six<li>seven</ul><div class="share-box">tweet</div>
      <form>mail</form></article><div id="comments"><article>first!</article></div><footer>&copy; x"""
    rows = [page(1, body), page(2, None), page(3, ""), page(4, "plain &amp; short"), (5, None, "<p>a<p>b"), (None, "odd url", "<script>x")]
    got = site_trees.extract_main_text(text_spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["A title\nOne <two>\nthree four five\nsix\nseven", "", "", "plain & short", "a\nb", ""]


def test_names_of_subjects_and_headlines_are_no_template():
    body = ("<article><header><h1>Head</h1></header><p class='social-policy'>one</p><section id='related-work'><p>two</p></section>"
            "<div class='site-menu_box'>menu</div><div class='ad'>ad</div></article>")
    assert site_trees.main_text(body, frozenset()) == "Head\none\ntwo"
    assert site_trees.main_text(f"<header>Site</header>{body}", frozenset()) == "Head\none\ntwo"


def test_repeated_boxes_of_a_site_are_removed(text_spark):
    words = [f"word{k}" for k in range(400)]
    rows = [page(k, f"<div class=page><div class=top>Our site<div class=x>since {1990 + k % 2}</div></div>"
                    + "".join(f"<p>{' '.join(words[(7 * k + j) % 380:][:12])}" for j in range(2 + k % 5)) + "</div>") for k in range(60)]
    got = site_trees.extract_main_text(text_spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all("site" not in r.text and "since" not in r.text and r.text.count("\n") == 1 + r.page_id % 5 for r in got)


def test_search_finds_the_nearest_vectors(text_spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0]  # one very common vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [rows[5], (9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16)]
    table = text_spark.createDataFrame(rows, "vec_id long, embedding array<float>").where(vector_graph.usable())
    index = vector_graph.build_index(table, k=10)
    got = {}
    for r in vector_graph.search(index, table.where("vec_id % 50 = 0").distinct(), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact, hits = vectors.astype(np.float32).astype(np.float64), 0
    for q in range(0, 3000, 50):
        score = (exact * exact[q]).sum(1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(3000), -score))[:10]
        found = [v for v, _ in got[q]]
        hits += len(set(best) & set(found))
        assert len(found) == 10 and q not in found and all(abs(score[v] - s) < 1e-9 for v, s in got[q])
        assert found == sorted(found, key=lambda v: (-score[v], v))
    assert hits >= 0.95 * 600


def test_no_vectors_give_no_neighbours(text_spark):
    none = text_spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>").where("false")
    assert vector_graph.search(vector_graph.build_index(none, 5), none, 5).count() == 0
