"""A semantic index of plain English text files, with no lemma table from the caller.

The lemma table is derived from the collection.  A word's longest known ending
says which base forms it may have; the first of them that the collection uses as
a word of its own is its lemma, else the likeliest one.  So "hoping" becomes
"hope" and "hopping" becomes "hop" without a dictionary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from latentspark.functions import text as T
from latentspark.plans import index_jobs, lsa
from latentspark.sources import tables
from latentspark.sources.files import read_corpus_folder

# Irregular forms, each after its lemma.
IRREGULAR = """
be am are is was were been being; have has had having; do does did done doing; go goes went gone;
begin began begun; break broke broken; bring brought; build built; buy bought; catch caught;
choose chose chosen; come came; draw drew drawn; drink drank drunk; drive drove driven; eat ate eaten;
fall fell fallen; feel felt; fight fought; find found; fly flew flown; forget forgot forgotten;
get got gotten; give gave given; grow grew grown; hear heard; hold held; keep kept; know knew known;
lead led; leave left; lose lost; make made; mean meant; meet met; pay paid; rise rose risen;
run ran; say said; see saw seen; seek sought; sell sold; send sent; shake shook shaken; sing sang sung;
sit sat; sleep slept; speak spoke spoken; spend spent; stand stood; steal stole stolen; swim swam swum;
take took taken; teach taught; tell told; think thought; throw threw thrown; wear wore worn; win won;
write wrote written; child children; foot feet; goose geese; man men; mouse mice; tooth teeth; woman women;
person people; life lives; wife wives; knife knives; leaf leaves; half halves; shelf shelves; wolf wolves;
die dying; lie lying; tie tying
"""
# Words that only look as if they had an ending.
WHOLE = """
always bed bus during evening everything gas hundred king lens morning news nothing
perhaps red series something species spring string thing wedding wing
"""
VOWEL = "[aeiouyà-öø-ÿ]"
# Stems that most often lost an e before the ending: "nam(e)", "creat(e)", "handl(e)", "forc(e)".
LOST_E = r"^[^aeiouy]*[aeiouy][^aeiouywx]$|(?:at|iz|[cuvz]|dg|rs|[aeiou]s|[^aeiouylr]l)$"
DOUBLED = r"([bdgklmnprt])\1$"


def _without(word: Column, ending: str, *instead: str) -> Column:
    stem = F.regexp_replace(word, f"{ending}$", "")
    return F.array(*[F.concat(stem, F.lit(end)) for end in instead])


def _verb_bases(word: Column, ending: str) -> Column:
    """What a verb may be without "ed" or "ing", likeliest first; itself if no vowel is left."""
    stem = F.regexp_replace(word, f"{ending}$", "")
    with_e = F.concat(stem, F.lit("e"))
    return (F.when(~stem.rlike(VOWEL) | (F.length(stem) < 2), F.array(word))
            .when(stem.rlike("(?:ll|ss|ff|zz)$"), F.array(stem, F.regexp_replace(stem, ".$", "")))
            .when(stem.rlike(DOUBLED), F.array(F.regexp_replace(stem, ".$", ""), stem))
            .when(stem.rlike(LOST_E), F.array(with_e, stem)).otherwise(F.array(stem, with_e)))


def base_forms(word: Column) -> Column:
    """Possible lemmas of a lower-case word by its longest known ending, likeliest first."""
    return (F.when(F.length(word) < 4, F.array(word))
            .when(word.rlike("sses$"), _without(word, "es", ""))
            .when(word.rlike("(?:ch|sh|x|zz)es$"), _without(word, "es", "", "e"))
            .when(word.rlike("ies$"), _without(word, "ies", "y", "ie"))
            .when(word.rlike("ied$"), _without(word, "ied", "y", "ie"))
            .when(word.rlike("oes$"), _without(word, "es", "", "e"))
            .when(word.rlike("(?:ss|us|is)$"), F.array(word))
            .when(word.rlike("ing$"), _verb_bases(word, "ing"))
            .when(word.rlike("eed$"), F.array(word))
            .when(word.rlike("ed$"), _verb_bases(word, "ed"))
            .when(word.rlike("s$"), _without(word, "s", ""))
            .otherwise(F.array(word)))


def english_lemmas(corpus: DataFrame) -> DataFrame:
    """(form, lemma) of the words of (file_path, content) whose lemma is another word."""
    known = [(form, lemma) for lemma, *forms in map(str.split, IRREGULAR.split(";")) for form in forms]
    known += [(word, word) for word in WHOLE.split()]
    irregular = F.broadcast(corpus.sparkSession.createDataFrame(known, "form string, irregular string"))
    words = (corpus.select(F.explode(F.array_distinct(T.word_tokens(F.col("content")))).alias("word"))
             .select(F.lower("word").alias("form")).where(T.is_term(F.col("form"))).distinct().checkpoint())
    options = words.select("form", F.posexplode(base_forms(F.col("form"))).alias("place", "base"))
    used = words.select(F.col("form").alias("base"), F.lit(True).alias("used"))
    # Words in use come first, then the likeliest.
    best = (options.join(used, "base", "left").groupBy("form")
            .agg(F.min_by("base", F.struct(F.col("used").isNull(), F.col("place"))).alias("regular")))
    return (best.join(irregular, "form", "left")
            .select("form", F.coalesce("irregular", "regular").alias("lemma")).where("form != lemma"))


def fit_plain(spark: SparkSession, corpus: DataFrame) -> lsa.SemanticIndex:
    """The index of English texts (file_path, content) under lemmas derived from them."""
    return lsa.fit_index(spark, corpus, english_lemmas(corpus).checkpoint())


def index_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Index the text files of a folder and save the index and its lemma table under ``out_dir``.

    ``saved_index.load_index`` opens it again.  Returns (table, rows).
    """
    index = fit_plain(spark, read_corpus_folder(spark, folder))
    index.lemmas.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/lemma_forms")
    return index_jobs.save_index(spark, index, out_dir)


def plain_folder_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept vectors of every file, indexed without the folder's own lemma table."""
    return fit_plain(spark, tables.corpus_files(spark, data_dir)).document_concepts
