"""Command filter jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from access_recon.operators import acls
from access_recon.sources.tables import SourceTables


def rule_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acls.rule_reviewers(SourceTables(spark, tables_dir).filter_rules)


def reviewer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return acls.reviewer_names(t.filter_rules, t.portal_users)


def filter_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return acls.filter_applications(t.command_filters, t.apps)


def filter_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return acls.filter_accounts(t.command_filters, t.system_users)


def assemble_command_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return acls.assemble_command_filters(t.command_filters, t.filter_rules, t.apps,
                                         t.system_users)


def label_rule_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acls.label_rule_actions(SourceTables(spark, tables_dir).filter_rules)


def acl_selectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return acls.acl_selectors(t.command_filters, t.system_users)


def extract_command_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acls.extract_command_filters(SourceTables(spark, tables_dir).command_filters)


def split_acls_by_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return acls.split_acls_by_action(t.command_filters, t.filter_rules, t.system_users)


def command_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return acls.command_groups(t.command_filters, t.filter_rules, t.portal_users)


def acl_group_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return acls.acl_group_links(
        acls.acl_rows(t.command_filters, t.filter_rules, t.system_users),
        acls.group_rows(t.command_filters, t.filter_rules, t.portal_users))


def acl_reviewer_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return acls.acl_reviewer_links(
        acls.acl_rows(t.command_filters, t.filter_rules, t.system_users), t.filter_rules)


def acl_scope_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Command filters that will protect less after the upgrade."""
    t = SourceTables(spark, tables_dir)
    return acls.acl_scope_loss(t.command_filters, t.filter_rules)
