"""Jobs that train, evaluate and apply the noun tagger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.text import NOUN_TAG
from starcast.jobs.run import JobResult, finish_job
from starcast.models.tagger import NounTagger, is_usable
from starcast.operators.splits import is_test, is_train
from starcast.sources import files
from starcast.sources.outputs import write_table


def train_tagger(tagged_tips: DataFrame, lexicon: DataFrame, output: str) -> JobResult:
    """Train a noun tagger on the `train` rows and evaluate the saved model on the `test` rows.

    Writes `<output>/model`, and each test token with its gold tag and the tagger's prediction.
    """
    spark = tagged_tips.sparkSession
    files.require_absent(spark, output)
    valid_df = tagged_tips.filter(is_usable())
    NounTagger.fit(valid_df.filter(is_train("subset")), lexicon).save(
        spark, f"{output}/model"
    )
    tokens_df = NounTagger.load(spark, f"{output}/model").tag(
        valid_df.filter(is_test("subset")), lexicon
    )
    gold_tag = F.get("tags", F.col("pos")).alias("hand_tag")
    predictions_df = write_table(
        tokens_df.select("tagged_id", "pos", "token", gold_tag, "is_noun"),
        f"{output}/tokens",
    )
    is_gold_noun = F.col("hand_tag") == NOUN_TAG
    true_positives = F.count_if(is_gold_noun & F.col("is_noun"))
    metrics_df = predictions_df.filter(F.isnotnull("hand_tag")).agg(
        F.try_divide(true_positives, F.count_if("is_noun")).alias("noun_precision"),
        F.try_divide(true_positives, F.count_if(is_gold_noun)).alias("noun_recall"),
    )
    metrics = metrics_df.first().asDict()
    result_df = predictions_df.withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.items()}
    )
    return finish_job(
        result_df,
        output,
        n_unusable=tagged_tips.filter(~is_usable()).count(),
        **metrics,
    )


def tag_nouns(
    tips: DataFrame, lexicon: DataFrame, model: str, output: str
) -> JobResult:
    """Extract nouns from tips with a saved tagger and write (business_id, tip_id, pos, token)."""
    spark = tips.sparkSession
    files.require_absent(spark, output)
    texts_df = tips.select("business_id", "tip_id", "text")
    tokens_df = NounTagger.load(spark, model).tag(texts_df, lexicon)
    nouns_df = write_table(tokens_df.filter("is_noun").drop("is_noun"), output)
    return finish_job(nouns_df, output, n_nouns=nouns_df.count())
