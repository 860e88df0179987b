"""Tests that extended model lineage is merged only once, even though it is both fingerprinted and saved."""

from shiftguard.models.lineage import FIT, Lineage


def test_extended_lineage_is_read_without_extra_shuffle(train, val, capsys):
    extended = Lineage.of({FIT: train}).extended({FIT: train, "val": val})
    extended.rows.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert extended.fingerprint == Lineage.of({FIT: train, "val": val}).fingerprint
