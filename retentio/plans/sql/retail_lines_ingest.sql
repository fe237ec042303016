{retail_valid}
