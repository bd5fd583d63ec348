"""Column expressions shared by loads and reports. All of them are built-in Spark expressions."""
