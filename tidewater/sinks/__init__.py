"""Writers: catalog tables (create, replace, aligned append) and JDBC tables."""
