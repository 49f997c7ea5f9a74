SELECT * FROM ${company_years}
