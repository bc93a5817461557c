"""Test that checkpointing a DataFrame preserves the caller's session configuration."""

import pytest

from tallymark.llm import tasks
from tallymark.llm.tasks import FREE_SHUFFLES, checkpoint_and_free_shuffles


@pytest.mark.parametrize("chosen", ["false", "true", None])
def test_shuffle_cleanup_is_enabled_unless_overridden_by_session(
    spark, monkeypatch, chosen
):
    session = spark.newSession()
    if chosen:
        session.conf.set(FREE_SHUFFLES, chosen)
    monkeypatch.setattr(tasks, "materialize", lambda _: session.conf.get(FREE_SHUFFLES))
    assert checkpoint_and_free_shuffles(session.range(1)) == (chosen or "true")
    assert session.conf.get(FREE_SHUFFLES, None) == chosen
