-- Writing to CSV and reading back returns the labelled customer table unchanged.
{proxy_label}
