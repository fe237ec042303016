{retail_log_features}
