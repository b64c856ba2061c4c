"""Identify interbank credits from their transaction narratives."""

import string
from datetime import date

from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    pmod,
    regexp_replace,
    split,
    translate,
    trim,
    xxhash64,
)

from levybook.functions.money import CREDIT, DEBIT
from levybook.models.classifier import fit_and_score
from levybook.sources.bank import Bank
from levybook.sources.schemas import LEG_KEY, LOCAL_LEG_KEY, TRANSACTION_JOIN_KEY
from levybook.stages.legs import find_transactions_debiting
from levybook.storage.scratch import WorkingTable, materialize

NUM_HASH_FEATURES = 1 << 15


def normalize_narrative(narrative_col: str) -> Column:
    """Lowercase ASCII letters, replace numbers with 0, strip punctuation and add a start token."""
    text = translate(narrative_col, string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_replace(regexp_replace(text, "[0-9]+", "0"), r"[^\p{L}\p{M}0]+", " ")
    return concat_ws(" ", lit("^"), trim(words))


def with_term_features(df: DataFrame) -> DataFrame:
    """Add binary ``features`` from the hashed unigrams and bigrams of ``wording``."""
    tokenized = df.withColumn("words", split("wording", " "))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    with_terms = with_bigrams.withColumn("terms", concat("words", "pairs"))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return (
        hashing_tf.setBinary(True).transform(with_terms).drop("words", "pairs", "terms")
    )


def label_credits(bank: Bank) -> DataFrame:
    """Return deduplicated live local credits to customers, with their normalized ``wording``.

    ``label`` is 1 if the credit's transaction debits a listed interbank account.
    """
    interbank = find_transactions_debiting(bank, bank.rules.interbank_accounts)
    return (
        bank.local_legs.where(CREDIT)
        .select(*LEG_KEY, "acid", "tran_particular")
        .distinct()
        .join(bank.customer_accounts, "acid", "left_semi")
        .select(*LEG_KEY, normalize_narrative("tran_particular").alias("wording"))
        .join(interbank.withColumn("label", lit(1)), TRANSACTION_JOIN_KEY, "left")
        .fillna(0, "label")
    )


def score_narratives(train_df: DataFrame, credits: DataFrame) -> DataFrame:
    """Train on a subset of `label_credits` and add a narrative ``score`` to ``credits``.

    Training rows are deduplicated by wording and label, and weighted by their count.
    """
    weighted = train_df.groupBy("wording", "label").agg(count("*").alias("weight"))
    with WorkingTable() as working_table:
        examples = with_term_features(working_table.store(weighted))
        return fit_and_score(examples, with_term_features(credits), penalty=0.02).drop(
            "features"
        )


def score_interbank_narratives(bank: Bank, cutoff_date: date) -> DataFrame:
    """Train on customer credits before ``cutoff_date`` and score the rest by narrative alone."""
    credits = materialize(label_credits(bank))
    is_training = col("tran_date") < cutoff_date
    scored = score_narratives(credits.where(is_training), credits.where(~is_training))
    return scored.select(*LOCAL_LEG_KEY, "label", "score")


def _score_out_of_fold(credits: DataFrame) -> DataFrame:
    """Score each fold with a model trained on the other, so memorized label errors do not leak."""
    is_even = pmod(xxhash64(*TRANSACTION_JOIN_KEY), 2) == 0
    even_fold = credits.where(is_even)
    odd_fold = credits.where(~is_even)
    return score_narratives(even_fold, odd_fold).union(
        score_narratives(odd_fold, even_fold)
    )


def score_unlisted_accounts(bank: Bank) -> DataFrame:
    """Score house accounts that are not listed in the rules as potential clearing accounts.

    ``mean_score`` averages the customer credits in the transactions that debit the account. An
    account is ``suspect`` if this is closer to the mean for known interbank credits than to the
    mean for all other credits. Scores are aggregated per transaction first to avoid a
    many-to-many join between payers and payees.
    """
    with WorkingTable() as working_table:
        credits = working_table.store(label_credits(bank))
        transactions = _score_out_of_fold(credits).groupBy(
            *TRANSACTION_JOIN_KEY, "label"
        )
        scores = materialize(
            transactions.agg(count("*").alias("n"), F.sum("score").alias("sum"))
        )
    mean_score = expr("sum(sum) / sum(n) AS mean_score")
    score_threshold = (
        scores.groupBy("label").agg(mean_score).agg(avg("mean_score")).scalar()
    )
    house_accounts = bank.core_accounts.where(
        col("cif_id") == bank.rules.house_customer
    )
    return (
        bank.local_legs.where(DEBIT)
        .select("acid", *TRANSACTION_JOIN_KEY)
        .distinct()
        .join(scores.where("label = 0"), TRANSACTION_JOIN_KEY)
        .groupBy("acid")
        .agg(F.sum("n").alias("credits"), mean_score)
        .join(house_accounts, "acid")
        .select("acid", "foracid", "acct_name", "credits", "mean_score")
        .withColumn("suspect", col("mean_score") > score_threshold)
    )
