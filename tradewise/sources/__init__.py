"""Reading the ERP extracts and writing report results."""
