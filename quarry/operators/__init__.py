"""DataFrame-to-DataFrame operators: text statistics, survey joins, profiles, imputation,
hypothesis tests, gap filling, density clustering, recommenders and hot-key joins."""
