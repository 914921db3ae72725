"""Writers: table versions, the reject table, the load report and JDBC delivery."""
