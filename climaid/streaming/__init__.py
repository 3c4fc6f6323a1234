"""Incremental statistics over a landing folder of ledger files."""

from climaid.streaming.yearly import start_yearly_climate_aid, yearly_climate_aid_stream

__all__ = ["start_yearly_climate_aid", "yearly_climate_aid_stream"]
