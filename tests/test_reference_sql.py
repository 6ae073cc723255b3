"""Each job against its reference SQL, on the smoke tables and on the odd tables."""

import pytest

from shortbook.jobs import cleaning, corrections, market, panels, quality, studies
from tests.frames import assert_same, duck

CASES = [
    ("ingest_disclosures", cleaning.ingest_disclosures, cleaning.INGEST_DISCLOSURES_SQL),
    ("quarantine_disclosures", cleaning.quarantine_disclosures, cleaning.QUARANTINE_DISCLOSURES_SQL),
    ("scan_disclosures_range", cleaning.scan_disclosures_range, cleaning.SCAN_DISCLOSURES_RANGE_SQL),
    ("parse_positions", cleaning.parse_positions, cleaning.PARSE_POSITIONS_SQL),
    ("fold_holder_ascii", cleaning.fold_holder_ascii, cleaning.FOLD_HOLDER_ASCII_SQL),
    ("count_holder_spellings", cleaning.count_holder_spellings, cleaning.COUNT_HOLDER_SPELLINGS_SQL),
    ("canonical_holder_map", cleaning.canonical_holder_map, cleaning.CANONICAL_HOLDER_MAP_SQL),
    ("clean_initial", cleaning.clean_initial, cleaning.CLEAN_INITIAL_SQL),
    ("mean_same_day", panels.mean_same_day, panels.MEAN_SAME_DAY_SQL),
    ("flag_position_changes", panels.flag_position_changes, panels.FLAG_POSITION_CHANGES_SQL),
    ("positions_panel", panels.positions_panel, panels.POSITIONS_PANEL_SQL),
    ("daily_statistics", panels.daily_statistics, panels.DAILY_STATISTICS_SQL),
    ("short_interest_daily", panels.short_interest_daily, panels.SHORT_INTEREST_DAILY_SQL),
    ("top_holders_by_stock", panels.top_holders_by_stock, panels.TOP_HOLDERS_BY_STOCK_SQL),
    ("position_spells", panels.position_spells, panels.POSITION_SPELLS_SQL),
    ("holder_activity_daily", panels.holder_activity_daily, panels.HOLDER_ACTIVITY_DAILY_SQL),
    ("read_price_bars", market.read_price_bars, market.READ_PRICE_BARS_SQL),
    ("load_market_index", market.load_market_index, market.LOAD_MARKET_INDEX_SQL),
    ("trading_calendar", market.trading_calendar, market.TRADING_CALENDAR_SQL),
    ("map_isin_to_ticker", market.map_isin_to_ticker, market.MAP_ISIN_TO_TICKER_SQL),
    ("build_issuers", market.build_issuers, market.BUILD_ISSUERS_SQL),
    ("stocks_panel", market.stocks_panel, market.STOCKS_PANEL_SQL),
    ("daily_returns", market.daily_returns, market.DAILY_RETURNS_SQL),
    ("late_disclosures", quality.late_disclosures, quality.LATE_DISCLOSURES_SQL),
    ("repeated_disclosures", quality.repeated_disclosures, quality.REPEATED_DISCLOSURES_SQL),
    ("issuer_name_variants", quality.issuer_name_variants, quality.ISSUER_NAME_VARIANTS_SQL),
    ("canonicalize_by_clean_name", cleaning.canonicalize_by_clean_name, cleaning.CANONICALIZE_BY_CLEAN_NAME_SQL),
    ("canonicalize_by_prefix", cleaning.canonicalize_by_prefix, cleaning.CANONICALIZE_BY_PREFIX_SQL),
    ("audit_holder_renames", cleaning.audit_holder_renames, cleaning.AUDIT_HOLDER_RENAMES_SQL),
    ("audit_position_repairs", cleaning.audit_position_repairs, cleaning.AUDIT_POSITION_REPAIRS_SQL),
    ("build_holders", cleaning.build_holders, cleaning.BUILD_HOLDERS_SQL),
    ("holder_concentration", panels.holder_concentration, panels.HOLDER_CONCENTRATION_SQL),
    ("short_interest_rollup", panels.short_interest_rollup, panels.SHORT_INTEREST_ROLLUP_SQL),
    ("monthly_statistics", panels.monthly_statistics, panels.MONTHLY_STATISTICS_SQL),
    ("new_short_series_monthly", panels.new_short_series_monthly, panels.NEW_SHORT_SERIES_MONTHLY_SQL),
    ("implausible_positions", panels.implausible_positions, panels.IMPLAUSIBLE_POSITIONS_SQL),
    ("find_failed_tickers", market.find_failed_tickers, market.FIND_FAILED_TICKERS_SQL),
    ("count_unmapped_isins", market.count_unmapped_isins, market.COUNT_UNMAPPED_ISINS_SQL),
    ("shared_tickers", market.shared_tickers, market.SHARED_TICKERS_SQL),
    ("off_calendar_bars", market.off_calendar_bars, market.OFF_CALENDAR_BARS_SQL),
    ("rolling_volatility", market.rolling_volatility, market.ROLLING_VOLATILITY_SQL),
    ("align_trading_calendar", market.align_trading_calendar, market.ALIGN_TRADING_CALENDAR_SQL),
    ("file_coverage", quality.file_coverage, quality.FILE_COVERAGE_SQL),
    ("short_interest_backtest", studies.short_interest_backtest, studies.SHORT_INTEREST_BACKTEST_SQL),
    ("new_short_waves", studies.new_short_waves, studies.NEW_SHORT_WAVES_SQL),
    ("portfolio_classes", studies.portfolio_classes, studies.PORTFOLIO_CLASSES_SQL),
    ("similar_portfolios", studies.similar_portfolios, studies.SIMILAR_PORTFOLIOS_SQL),
    ("repair_isin_typos", corrections.repair_isin_typos, corrections.REPAIR_ISIN_TYPOS_SQL),
    ("repair_lost_scale", corrections.repair_lost_scale, corrections.REPAIR_LOST_SCALE_SQL),
    ("correct_short_interest", corrections.correct_short_interest, corrections.CORRECT_SHORT_INTEREST_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder_name, name, job, sql):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    assert_same(job(spark, folder), duck(folder), sql)
