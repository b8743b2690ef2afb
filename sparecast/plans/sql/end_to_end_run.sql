-- Rows and parts of each stage's table.
-- uses: fleet_enrichment, scored_market, model_summary, streamlined_results
SELECT 'fleet_family_features' AS stage, count(*) AS n_rows, NULL::BIGINT AS n_parts FROM fleet_family_features
UNION ALL SELECT 'demand_classification', count(*), count(DISTINCT pn) FROM demand_classification
UNION ALL SELECT 'demand_preparation', count(*), count(DISTINCT pn) FROM demand_preparation
UNION ALL SELECT 'catalog_best_code', count(*), count(DISTINCT pn) FROM catalog_best_code
UNION ALL SELECT 'fleet_enrichment', count(*), count(DISTINCT pn) FROM fleet_enrichment
UNION ALL SELECT 'market_tightness', count(*), count(DISTINCT pn) FROM market_tightness
UNION ALL SELECT 'scored_market', count(*), count(DISTINCT pn) FROM scored_market
UNION ALL SELECT 'ensemble_predictions', count(*), count(DISTINCT pn) FROM ensemble_predictions
UNION ALL SELECT 'model_summary', count(*), NULL FROM model_summary
UNION ALL SELECT 'streamlined_results', count(*), count(DISTINCT pn) FROM streamlined_results
