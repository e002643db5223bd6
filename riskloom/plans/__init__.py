"""The credit-risk recipe and the named jobs built from the operators."""
