"""DataFrame-to-DataFrame steps of the transform: validate, flatten, recode."""
